SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity, staged_id, station_id
FROM {{first_arrivals}}
JOIN dim_station USING (station_sk)
ANTI JOIN fact_observation USING (station_sk, observation_timestamp)
