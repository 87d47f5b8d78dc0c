SELECT
    data, dayname(data) AS giorno, num_treni, treni_ritardo,
    greatest(
        CASE giorno WHEN 'Sunday' THEN 1899 WHEN 'Saturday' THEN 2280 ELSE 2520 END - num_treni, 0
    ) AS cancellati,
    num_treni - treni_ritardo AS in_orario,
    in_orario / (num_treni + cancellati) * 100 AS verde,
    treni_ritardo / (num_treni + cancellati) * 100 AS giallo,
    cancellati / (num_treni + cancellati) * 100 AS rosso,
    verde + giallo AS rosso_base
FROM (
    SELECT data, count(*) AS num_treni, count(*) FILTER (is_late) AS treni_ritardo
    FROM ${train_daily_delay}
    GROUP BY ALL
)
WHERE treni_ritardo > 0
