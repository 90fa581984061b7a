SELECT *, lag(observation_timestamp) OVER series AS previous_at, lag(wind_speed) OVER series AS previous_speed
FROM {{not_null_filter}}
WINDOW series AS (PARTITION BY station_sk ORDER BY observation_timestamp)
