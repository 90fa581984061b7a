-- Each station's mean temperature per UTC day, and the mean of those means.
SELECT station_sk, timezone('UTC', observation_timestamp)::DATE AS observation_date, avg(temperature) AS mean,
       avg(mean) OVER (PARTITION BY station_sk) AS usual_mean
FROM fact_observation
WHERE temperature IS NOT NULL
GROUP BY 1, 2
