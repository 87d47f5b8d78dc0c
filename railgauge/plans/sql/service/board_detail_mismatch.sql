SELECT
    station_id, count(*) AS compared, count(*) FILTER (difference > 0) AS differing,
    avg(difference) AS mean_abs_diff, max(difference) AS max_abs_diff
FROM (
    SELECT
        stazione_rilevamento AS station_id,
        abs(entry.ritardo::BIGINT - details.ritardo) AS difference
    FROM ${board_sightings} AS entry
    JOIN ${detail_answers} AS answer USING (poll_ts, numero, id_origine)
    JOIN ${train_details} AS details ON details.response_id = answer.response_id
)
WHERE station_id IS NOT NULL AND difference IS NOT NULL
GROUP BY ALL
