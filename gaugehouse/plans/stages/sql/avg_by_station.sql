SELECT station_id, station_name, avg(temperature) AS avg_temperature FROM {{fact_dim_join}} GROUP BY ALL
