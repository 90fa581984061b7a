-- Every temperature beside the ones before and after it.
SELECT station_sk, observation_timestamp, temperature,
       lag(observation_timestamp) OVER series AS previous_at, lag(temperature) OVER series AS previous_temperature,
       lead(observation_timestamp) OVER series AS next_at, lead(temperature) OVER series AS next_temperature
FROM fact_observation WHERE temperature IS NOT NULL
WINDOW series AS (PARTITION BY station_sk ORDER BY observation_timestamp)
