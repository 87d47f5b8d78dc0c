SELECT line_id, received_at, payload, reason
FROM ${checked_statuses}
WHERE reason IS NOT NULL
