WITH applied AS (
    SELECT DISTINCT * FROM station_updates
    WHERE list_has_any(set_fields, ['station_name', 'station_timezone', 'latitude', 'longitude', 'last_observation_at'])
      AND ('station_name' IN set_fields AND length(station_name) > 500) IS NOT TRUE
      AND ('station_timezone' IN set_fields AND length(station_timezone) > 500) IS NOT TRUE
), writes AS (
    -- The stored row counts as the first write to all its fields.
    SELECT *, row_number() OVER (PARTITION BY station_sk ORDER BY updated_at NULLS FIRST, update_id) AS turn
    FROM (SELECT * FROM dim_station UNION ALL BY NAME SELECT * FROM applied SEMI JOIN dim_station USING (station_sk))
)
SELECT station_sk, max(station_id) AS station_id,
       last(station_name ORDER BY turn) FILTER (turn = 1 OR 'station_name' IN set_fields) AS station_name,
       last(station_timezone ORDER BY turn) FILTER (turn = 1 OR 'station_timezone' IN set_fields) AS station_timezone,
       last(latitude ORDER BY turn) FILTER (turn = 1 OR 'latitude' IN set_fields) AS latitude,
       last(longitude ORDER BY turn) FILTER (turn = 1 OR 'longitude' IN set_fields) AS longitude,
       last(last_observation_at ORDER BY turn) FILTER (turn = 1 OR 'last_observation_at' IN set_fields)
           AS last_observation_at,
       count(update_id) AS updates_applied
FROM writes
GROUP BY station_sk
