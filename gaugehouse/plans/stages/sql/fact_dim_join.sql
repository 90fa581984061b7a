SELECT station_id, station_name, observation_timestamp, temperature, wind_speed, humidity
FROM fact_observation JOIN dim_station USING (station_sk)
