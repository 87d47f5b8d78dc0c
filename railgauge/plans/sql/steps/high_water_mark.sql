SELECT max(data_ora) AS mark FROM rilevazioni_sensori
