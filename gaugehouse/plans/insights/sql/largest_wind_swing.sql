SELECT station_id, previous_at AS from_at, observation_timestamp AS to_at, previous_speed AS from_speed,
       wind_speed AS to_speed, wind_speed - previous_speed AS change
FROM {{lag_previous_reading}} JOIN dim_station USING (station_sk)
WHERE previous_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY abs(change) DESC, previous_at) = 1
