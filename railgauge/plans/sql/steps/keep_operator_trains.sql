SELECT * EXCLUDE (turn)
FROM ${regional_sightings}
WHERE numero IS NOT NULL
QUALIFY bool_and(codice_cliente IS NOT DISTINCT FROM 63) OVER (PARTITION BY poll_ts, numero)
