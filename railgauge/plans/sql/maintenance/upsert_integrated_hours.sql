WITH before AS MATERIALIZED ${integrated_hourly}
SELECT *, if(data_ora IN (SELECT data_ora FROM before), 'update', 'insert') AS change_kind
FROM (FROM ${load_all_and_export} EXCEPT FROM before)
