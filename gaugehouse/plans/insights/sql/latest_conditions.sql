SELECT station_id,
       arg_max(f.temperature, t) AS temperature, max(t) FILTER (f.temperature IS NOT NULL) AS temperature_at,
       arg_max(f.wind_speed, t) AS wind_speed, max(t) FILTER (f.wind_speed IS NOT NULL) AS wind_speed_at,
       arg_max(f.humidity, t) AS humidity, max(t) FILTER (f.humidity IS NOT NULL) AS humidity_at
FROM dim_station
LEFT JOIN (SELECT *, observation_timestamp AS t FROM fact_observation WHERE t <= '2024-01-31 00:00:00Z') f
    USING (station_sk)
GROUP BY ALL
