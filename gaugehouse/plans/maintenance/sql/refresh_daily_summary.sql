SELECT station_sk, timezone('UTC', observation_timestamp)::DATE AS observation_date, count(*) AS readings,
       count(staged_id) AS new_readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS avg_temperature,
       max(wind_speed) AS max_wind_speed
FROM (SELECT * FROM fact_observation UNION ALL BY NAME SELECT * FROM {{stream_deduplicate_readings}})
GROUP BY ALL
