SELECT boards.*, if(outcome = 'ok', 'unreadable', outcome) AS reason
FROM ${station_boards} AS boards JOIN ${classify_responses} USING (response_id)
WHERE NOT readable
