WITH members AS (
    SELECT *, date_trunc('week', timezone('UTC', observation_timestamp))::DATE - unnest([0, 7]) AS week_start
    FROM {{fact_dim_join}}
), weeks AS (
    SELECT station_id, week_start, count(temperature) AS temperature_readings,
           (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS avg_temperature
    FROM members
    WHERE timezone('UTC', observation_timestamp) <= week_start + 7
    GROUP BY ALL
)
SELECT w.*, w.avg_temperature - p.avg_temperature AS change_from_previous
FROM weeks w LEFT JOIN weeks p ON p.station_id = w.station_id AND p.week_start = w.week_start - 7
