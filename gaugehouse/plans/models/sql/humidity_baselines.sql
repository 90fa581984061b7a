-- The facts whose humidity is estimated, with the mean that the estimate has to beat.
SELECT station_sk, observation_timestamp, humidity,
       coalesce(avg(known) OVER (PARTITION BY station_sk), avg(known) OVER ()) AS baseline
FROM (SELECT *, if(observation_timestamp < '2024-01-22', humidity, NULL) AS known FROM fact_observation)
QUALIFY temperature IS NOT NULL AND known IS NULL
