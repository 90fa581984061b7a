SELECT response_id, requested_id, fetched_at, station_id, station_name, station_timezone, latitude, longitude
FROM {{checked_stations}}
WHERE reason IS NULL
