-- The number of facts and all reporting stations per day.
SELECT observation_timestamp::DATE AS observation_date, count(*) AS readings, list(DISTINCT station_sk) AS stations
FROM fact_observation
GROUP BY ALL
