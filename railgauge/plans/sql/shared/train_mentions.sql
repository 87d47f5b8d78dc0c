-- The trains that each post names.
SELECT DISTINCT id, try_cast(digits AS BIGINT) AS numero, created_at, disagio
FROM (SELECT *, unnest(regexp_extract_all(lower(text), 'treno ([0-9]+)', 1)) AS digits FROM tweets)
WHERE length(digits) <= 18
