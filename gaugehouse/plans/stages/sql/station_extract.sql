SELECT response_id, station_id, station_name, station_timezone FROM {{flatten_station_documents}}
