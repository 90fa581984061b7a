SELECT requested_id, station_id, dim_station.station_name, avg_temperature, max_wind_speed_change
FROM (SELECT requested_id, coalesce(station_id, requested_id) AS station_id FROM {{station_key_lookup}})
LEFT JOIN dim_station USING (station_id)
LEFT JOIN {{round_decimal}} USING (station_sk)
LEFT JOIN {{max_wind_speed_change_all}} USING (station_id)
