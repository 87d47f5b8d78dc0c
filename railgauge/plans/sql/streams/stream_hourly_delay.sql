-- The stream ends with the figures of all observations.
FROM ${hourly_delay}
