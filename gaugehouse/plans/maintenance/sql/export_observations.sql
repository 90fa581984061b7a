SELECT station_id, observation_timestamp, timezone('UTC', observation_timestamp)::DATE AS observation_date,
       station_name, station_timezone, latitude, longitude, temperature, wind_speed, humidity
FROM fact_observation JOIN dim_station USING (station_sk)
