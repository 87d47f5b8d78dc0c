-- The stream ends with the hourly table of all rows.
FROM ${integrated_hourly}
