SELECT
    id_origine, date_trunc('week', data)::DATE AS week_start, nome,
    count(*) AS train_days, count(*) FILTER (is_late) AS late_train_days,
    count(*) FILTER (is_late) / count(*) AS late_share,
    sum(delay_sum) / sum(delay_count) AS mean_delay
FROM ${origin_train_days} LEFT JOIN stazioni_api ON id = id_origine
GROUP BY ALL
