SELECT id_sensore, data_ora, valore, provincia
FROM rilevazioni_sensori JOIN sensori ON id = id_sensore
