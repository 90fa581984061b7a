SELECT station_id, station_name, max(change) AS max_wind_speed_change
FROM (
    SELECT *, wind_speed - lag(wind_speed) OVER (PARTITION BY station_id ORDER BY observation_timestamp) AS change
    FROM {{fact_dim_join}} WHERE wind_speed IS NOT NULL
)
WHERE change IS NOT NULL
GROUP BY ALL
