-- The last valid document of each station and fetch time.
SELECT * FROM {{flatten_station_documents}}
QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id, fetched_at)
