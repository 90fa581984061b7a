SELECT station_sk, week_start, count(temperature) AS temperature_readings,
       (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS avg_temperature
FROM (
    SELECT *, date_trunc('week', timezone('UTC', observation_timestamp))::DATE - unnest([0, 7]) AS week_start
    FROM {{first_arrivals}}
)
WHERE timezone('UTC', observation_timestamp) <= week_start + 7
GROUP BY ALL
