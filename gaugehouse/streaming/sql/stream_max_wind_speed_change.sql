SELECT station_sk, count(*) AS wind_readings, max(change) AS max_wind_speed_change
FROM (
    SELECT *, wind_speed - lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS change
    FROM {{first_arrivals}}
    WHERE wind_speed IS NOT NULL AND observation_timestamp >= '2024-01-24 00:00:00Z'
)
GROUP BY ALL
HAVING count(*) >= 2
