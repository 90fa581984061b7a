SELECT station_sk, min(observation_timestamp) AS started_at, max(observation_timestamp) AS ended_at, temperature,
       count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_sk ORDER BY observation_timestamp)
              - row_number() OVER (PARTITION BY station_sk, temperature ORDER BY observation_timestamp) AS run
    FROM fact_observation WHERE temperature IS NOT NULL
)
GROUP BY station_sk, temperature, run
HAVING readings >= 6 AND ended_at >= started_at + INTERVAL 12 HOUR
