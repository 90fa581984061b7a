SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity, staged_id
FROM {{stream_deduplicate_readings}} JOIN {{fetch_window}} USING (station_sk)
WHERE observation_timestamp < window_start
