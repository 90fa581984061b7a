-- The latest valid document of each station.
SELECT * FROM {{flatten_station_documents}}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, response_id DESC) = 1
