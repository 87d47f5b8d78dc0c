SELECT *
FROM (
    SELECT
        id, created_at, disagio AS old_disagio,
        regexp_matches(
            lower(text), '(^|[^\pL])(ritard|guast|cancellazion|cancellat|soppress|fermo|fermi)'
        )::INTEGER AS disagio
    FROM ${distinct_posts}
)
WHERE disagio <> old_disagio
