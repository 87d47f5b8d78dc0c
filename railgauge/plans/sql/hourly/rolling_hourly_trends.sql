SELECT
    data_ora,
    count(*) OVER past AS num_hours,
    avg(ritardo_medio) OVER past AS ritardo_24h,
    avg(somma_disagio) OVER past AS disagio_24h,
    avg(mm_pioggia) FILTER (mm_pioggia >= 0) OVER past AS pioggia_24h
FROM ${integrated_hourly}
WINDOW past AS (ORDER BY data_ora RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
