SELECT id_sensore, data_ora, valore FROM ${loaded_readings}
