WITH week AS (
    SELECT *, CASE WHEN temperature IS NOT NULL AND observation_timestamp < '2024-01-29 00:00:00Z'
                   THEN timezone('UTC', observation_timestamp) END AS covered
    FROM {{week_range_join}}
)
SELECT station_id, count(observation_timestamp) AS readings, readings - count(temperature) AS missing_temperature,
       readings - count(wind_speed) AS missing_wind_speed, readings - count(humidity) AS missing_humidity,
       count(DISTINCT covered::DATE)::INT AS days_covered,
       count(DISTINCT date_trunc('hour', covered))::INT AS hours_covered
FROM dim_station LEFT JOIN week USING (station_sk)
GROUP BY station_id
