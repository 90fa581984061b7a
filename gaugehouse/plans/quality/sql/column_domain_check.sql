SELECT DISTINCT source_table, row_id, column_name, rule
FROM (
    SELECT 'staged_observations' AS source_table, staged_id AS row_id,
           unnest(['station_sk', 'observation_timestamp', 'temperature', 'wind_speed', 'humidity']) AS column_name,
           unnest(['not_null', 'not_null', 'range', 'range', 'range']) AS rule,
           unnest([station_sk IS NULL, observation_timestamp IS NULL,
                   abs(temperature) > 999.99, abs(wind_speed) > 999.99, abs(humidity) > 999.99]) AS broken
    FROM staged_observations
    UNION ALL
    SELECT 'station_updates', update_id, unnest(['station_sk', 'station_name', 'station_timezone']),
           unnest(['not_null', 'length', 'length']),
           unnest([station_sk IS NULL, length(station_name) > 500, length(station_timezone) > 500])
    FROM station_updates
    UNION ALL
    SELECT 'dim_station', station_sk, unnest(['station_id', 'station_name', 'station_timezone']), 'length',
           unnest([length(station_id) > 100, length(station_name) > 500, length(station_timezone) > 500])
    FROM dim_station
)
WHERE broken
