SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity
FROM {{incremental_filter}}
JOIN (SELECT DISTINCT response_id, fetched_at FROM observation_responses) USING (response_id)
ANTI JOIN fact_observation USING (station_sk, observation_timestamp)
QUALIFY row_number() OVER (PARTITION BY station_sk, observation_timestamp ORDER BY fetched_at, response_id) = 1
