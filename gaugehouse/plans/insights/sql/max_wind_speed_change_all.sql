SELECT station_id, station_name, max(change) AS max_wind_speed_change
FROM {{decimal_delta}} JOIN dim_station USING (station_sk)
GROUP BY ALL
