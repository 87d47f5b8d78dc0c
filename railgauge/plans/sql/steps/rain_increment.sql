-- The dry run gives what the load appends.
FROM ${load_rain_increment}
