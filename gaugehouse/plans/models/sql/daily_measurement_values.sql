-- All values of each measurement per day, from which the exact quantiles follow.
SELECT observation_timestamp::DATE AS observation_date, name AS measurement, count(*) AS value_count,
       list(value::DOUBLE) AS all_values
FROM (UNPIVOT fact_observation ON temperature, wind_speed, humidity)
GROUP BY ALL
