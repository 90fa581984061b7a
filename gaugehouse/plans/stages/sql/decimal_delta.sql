SELECT station_sk, observation_timestamp, wind_speed - previous_speed AS change
FROM {{lag_previous_reading}}
WHERE previous_speed IS NOT NULL
