SELECT data_ora, ritardo_medio, somma_disagio FROM ${integrated_hourly} WHERE somma_disagio > 4
