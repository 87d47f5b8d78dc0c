-- The sightings at the polled stations; `turn` is their order within a poll.
SELECT
    *,
    row_number() OVER (
        PARTITION BY poll_ts ORDER BY stazione_rilevamento, endpoint DESC, response_id, entry_no
    ) AS turn
FROM ${board_sightings}
WHERE stazione_rilevamento IN (SELECT id FROM ${regional_stations})
