SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity, response_id
FROM {{checked_elements}}
JOIN dim_station ON station_id = requested_id
SEMI JOIN {{observation_violations}} USING (response_id)
ANTI JOIN fact_observation USING (station_sk, observation_timestamp)
ANTI JOIN {{incremental_filter}} USING (station_sk, observation_timestamp)
WHERE reason IS NULL AND observation_timestamp <= '2024-01-31 00:00:00Z'
QUALIFY row_number() OVER (PARTITION BY station_sk, observation_timestamp ORDER BY fetched_at, response_id) = 1
