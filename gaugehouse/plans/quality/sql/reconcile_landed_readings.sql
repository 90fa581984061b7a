SELECT requested_id,
       CASE WHEN NOT response_ok THEN 'rejected'
            WHEN d.station_sk IS NULL THEN 'unknown_station'
            WHEN f.station_sk IS NOT NULL THEN
                if((r.temperature, r.wind_speed, r.humidity) IS DISTINCT FROM (f.temperature, f.wind_speed, f.humidity),
                   'stored_different', 'stored_same')
            WHEN r.observation_timestamp < coalesce(last_observation_at + INTERVAL 1 SECOND, '2024-01-24 00:00:00Z')
                THEN 'too_late'
            WHEN r.observation_timestamp > '2024-01-31 00:00:00Z' THEN 'future'
            ELSE 'new' END AS fate,
       count(*) AS readings, count(DISTINCT r.observation_timestamp) AS instants
FROM {{flatten_observation_documents}} r
LEFT JOIN dim_station d ON station_id = requested_id
LEFT JOIN fact_observation f ON f.station_sk = d.station_sk AND f.observation_timestamp = r.observation_timestamp
GROUP BY ALL
