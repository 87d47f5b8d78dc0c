SELECT * FROM ${hourly_delay} LEFT JOIN ${hourly_complaints} USING (data_ora)
