WITH findings AS (
    SELECT station_id AS requested_id, station_name, 'avg_temperature' AS insight,
           'Average Temperature: ' || coalesce(avg_temperature::VARCHAR, 'None') AS figure
    FROM {{avg_temperature_last_week}}
    UNION ALL
    SELECT station_id, station_name, 'max_wind_speed_change', 'Max Wind Speed Change: ' || max_wind_speed_change
    FROM {{max_wind_speed_change}}
)
SELECT requested_id, insight, figure IS NOT NULL AS found,
       coalesce('Station ID: ' || requested_id || ', Station Name: ' || coalesce(station_name, 'None')
                    || ', ' || figure,
                'No insights found for station ID: ' || requested_id) AS message
FROM (SELECT requested_id, unnest(['avg_temperature', 'max_wind_speed_change']) AS insight FROM {{requested_ids}})
LEFT JOIN findings USING (requested_id, insight)
