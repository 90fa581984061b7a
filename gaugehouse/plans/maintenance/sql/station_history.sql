WITH changes AS (
    SELECT *, (station_id, station_name, station_timezone, latitude, longitude) AS attributes
    FROM {{document_timeline}}
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, (row_number() OVER series)::INT AS version, station_name, station_timezone, latitude, longitude,
       fetched_at AS valid_from, lead(fetched_at) OVER series AS valid_to
FROM changes
WINDOW series AS (PARTITION BY station_id ORDER BY fetched_at)
