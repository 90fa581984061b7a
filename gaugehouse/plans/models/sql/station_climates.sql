-- The features by which stations are clustered.
SELECT station_sk, avg(temperature) AS mean_temperature, stddev_pop(temperature) AS sd_temperature,
       avg(wind_speed) AS mean_wind_speed, avg(humidity) AS mean_humidity
FROM fact_observation
GROUP BY ALL
