SELECT * FROM {{max_wind_speed_change_all}} WHERE station_id IN {{requested_ids}}
