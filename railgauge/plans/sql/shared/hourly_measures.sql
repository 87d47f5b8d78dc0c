-- The values of the hourly table that a correlation may use, one row each.
SELECT measure, data_ora, measure_value
FROM ${hourly_chart_series}
WHERE measure_value IS NOT NULL AND NOT (measure = 'mm_pioggia' AND measure_value < 0)
