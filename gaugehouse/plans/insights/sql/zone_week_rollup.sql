SELECT ['zone_day', 'zone', 'day', 'all'][grouping(station_timezone, observation_date) + 1] AS level,
       station_timezone, observation_date, count(DISTINCT station_sk) AS stations, count(*) AS readings,
       (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS avg_temperature,
       max(wind_speed) AS max_wind_speed
FROM (SELECT *, timezone('UTC', observation_timestamp)::DATE AS observation_date FROM {{week_range_join}})
JOIN dim_station USING (station_sk)
GROUP BY CUBE (station_timezone, observation_date)
HAVING count(*) > 0
