-- The export changes no value.
FROM ${hourly_complaints}
