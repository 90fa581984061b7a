SELECT response_id, station_sk, observation_timestamp, temperature, wind_speed, humidity
FROM {{accepted_elements}}
JOIN dim_station ON station_id = requested_id
JOIN {{fetch_window}} USING (station_sk)
WHERE observation_timestamp BETWEEN window_start AND window_end
