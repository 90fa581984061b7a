WITH compared AS (
    SELECT station_id, station_sk,
           concat_ws(',', CASE WHEN n.station_name IS DISTINCT FROM o.station_name THEN 'station_name' END,
                          CASE WHEN n.station_timezone IS DISTINCT FROM o.station_timezone THEN 'station_timezone' END,
                          CASE WHEN n.latitude IS DISTINCT FROM o.latitude THEN 'latitude' END,
                          CASE WHEN n.longitude IS DISTINCT FROM o.longitude THEN 'longitude' END) AS different,
           (n.station_name IS NULL AND o.station_name IS NOT NULL)::INT
               + (n.station_timezone IS NULL AND o.station_timezone IS NOT NULL)::INT
               + (n.latitude IS NULL AND o.latitude IS NOT NULL)::INT
               + (n.longitude IS NULL AND o.longitude IS NOT NULL)::INT AS cleared_fields
    FROM {{current_attributes}} n LEFT JOIN dim_station o USING (station_id)
)
SELECT station_id, station_sk,
       CASE WHEN station_sk IS NULL THEN 'insert' WHEN different <> '' THEN 'update' ELSE 'unchanged' END AS action,
       if(station_sk IS NULL, '', different) AS changed_fields, cleared_fields
FROM compared
