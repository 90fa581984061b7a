SELECT response_id, station_id, has_coordinates, longitude, latitude FROM {{checked_stations}} WHERE reason IS NULL
