SELECT *
FROM api_responses
WHERE endpoint IN ('partenze', 'arrivi') AND station_id IN (SELECT id FROM ${regional_stations})
