-- The times, in days since 2024-01-01, and the temperatures of the stations that have enough for a fit.
SELECT station_sk, list(epoch(observation_timestamp) / 86400 - 19723) AS days, list(temperature::DOUBLE) AS temperatures
FROM fact_observation
WHERE temperature IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 24
   AND count(DISTINCT observation_timestamp::DATE) >= 3
   AND count(DISTINCT hour(observation_timestamp)) >= 4
