SELECT DISTINCT id_origine AS source, id_destinazione AS target
FROM ${train_details}
WHERE id_origine <> id_destinazione
