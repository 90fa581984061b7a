WITH zones AS (
    -- DuckDB also knows abbreviations and System V names, which are no IANA zones.
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
      AND (length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT',
                                         'UTC', 'WET'))
)
SELECT station_id, timezone(coalesce(name, 'UTC'), observation_timestamp)::DATE AS local_date,
       coalesce(name, 'UTC') AS zone_used, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS avg_temperature,
       max(wind_speed) AS max_wind_speed,
       (round(sum(humidity) * 100 / count(humidity)) / 100)::DECIMAL(5, 2) AS avg_humidity
FROM fact_observation JOIN dim_station USING (station_sk) LEFT JOIN zones ON name = station_timezone
GROUP BY ALL
