-- The index column is ignored when the export is read.
FROM ${integrated_hourly}
