SELECT station_id, station_name, avg(temperature) AS avg_temperature
FROM {{week_range_join}} JOIN dim_station USING (station_sk)
GROUP BY ALL
