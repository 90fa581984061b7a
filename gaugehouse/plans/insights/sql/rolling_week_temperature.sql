SELECT station_sk, observation_timestamp, count(temperature) OVER week AS window_readings,
       (round(sum(temperature) OVER week * 100 / window_readings) / 100)::DECIMAL(5, 2) AS rolling_avg,
       temperature - rolling_avg AS departure
FROM fact_observation
WINDOW week AS (PARTITION BY station_sk ORDER BY epoch_us(observation_timestamp) RANGE 604800000000 PRECEDING)
