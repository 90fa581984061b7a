-- Every distinct station response with its typed fields and its first fault.
WITH members AS (
    SELECT response_id, requested_id, fetched_at,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           nullif(json_extract(document, '$.properties.stationIdentifier'), 'null') AS id,
           nullif(json_extract(document, '$.properties.name'), 'null') AS name,
           nullif(json_extract(document, '$.properties.timeZone'), 'null') AS zone,
           nullif(json_extract(document, '$.geometry.coordinates'), 'null') AS coordinates,
           coalesce(json_array_length(coordinates) >= 2, false) AS has_coordinates,
           CASE WHEN has_coordinates THEN nullif(json_extract(coordinates, '$[0]'), 'null') END AS east,
           CASE WHEN has_coordinates THEN nullif(json_extract(coordinates, '$[1]'), 'null') END AS north
    FROM (SELECT DISTINCT * FROM station_responses)
)
SELECT response_id, requested_id, fetched_at, has_coordinates, document,
       json_extract_string(id, '$') AS station_id,
       json_extract_string(name, '$') AS station_name,
       json_extract_string(zone, '$') AS station_timezone,
       TRY_CAST(north::VARCHAR AS DECIMAL(12, 8)) AS latitude,
       TRY_CAST(east::VARCHAR AS DECIMAL(12, 8)) AS longitude,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(station_id, '') = '' THEN 'missing_id'
            WHEN json_type(id) <> 'VARCHAR' OR json_type(name) <> 'VARCHAR' OR json_type(zone) <> 'VARCHAR'
                 OR json_type(coordinates) <> 'ARRAY'
                 OR json_type(east) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 OR json_type(north) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'wrong_type'
            WHEN length(station_id) > 100 OR length(station_name) > 500 OR length(station_timezone) > 500
                 THEN 'too_long'
            WHEN east IS NOT NULL AND longitude IS NULL OR north IS NOT NULL AND latitude IS NULL THEN 'overflow'
       END AS reason
FROM members
