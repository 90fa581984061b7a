SELECT o.station_sk, station_id, n.station_name, n.station_timezone, n.latitude, n.longitude, last_observation_at,
       CASE c.action WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated' ELSE 'kept' END AS action
FROM {{current_attributes}} n
JOIN {{station_upsert_changes}} c USING (station_id)
LEFT JOIN dim_station o USING (station_id)
