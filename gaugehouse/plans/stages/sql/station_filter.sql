SELECT * FROM dim_station WHERE station_id IN {{requested_ids}}
