SELECT data, count(*) AS treni_ritardo FROM ${late_trains} GROUP BY ALL
