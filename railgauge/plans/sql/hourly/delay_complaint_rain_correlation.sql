WITH
    measures AS MATERIALIZED ${hourly_measures},
    pairs (measure_x, measure_y) AS (
        VALUES ('ritardo_medio', 'somma_disagio'), ('somma_ritardi', 'somma_disagio'),
            ('mm_pioggia', 'ritardo_medio'), ('mm_pioggia', 'somma_disagio')
    ),
    points AS (
        SELECT
            measure_x, measure_y, a.measure_value AS x, b.measure_value AS y,
            row_number() OVER (PARTITION BY measure_x, measure_y ORDER BY x) AS place_x,
            row_number() OVER (PARTITION BY measure_x, measure_y ORDER BY y) AS place_y
        FROM pairs
        JOIN measures AS a ON a.measure = measure_x
        JOIN measures AS b ON b.measure = measure_y AND b.data_ora = a.data_ora
    ),
    ranked AS (
        SELECT
            *,
            avg(place_x) OVER (PARTITION BY measure_x, measure_y, x) AS rank_x,
            avg(place_y) OVER (PARTITION BY measure_x, measure_y, y) AS rank_y
        FROM points
    )
SELECT
    measure_x, measure_y, count(x) AS num_hours,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM pairs LEFT JOIN ranked USING (measure_x, measure_y)
GROUP BY ALL
