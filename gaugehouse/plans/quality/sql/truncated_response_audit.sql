SELECT response_id, requested_id, json_extract_string(document, '$.pagination.next') AS next_url,
       coalesce(len(features), 0) AS readings, oldest_at,
       coalesce(last_observation_at + INTERVAL 1 SECOND, '2024-01-24 00:00:00Z') AS window_start,
       oldest_at IS NULL OR oldest_at > window_start AS may_skip_readings
FROM {{checked_collections}}
LEFT JOIN (SELECT response_id, min(observation_timestamp) AS oldest_at FROM {{checked_elements}} GROUP BY ALL)
    USING (response_id)
LEFT JOIN dim_station ON station_id = requested_id
WHERE accepted AND json_type(document, '$.pagination.next') = 'VARCHAR' AND next_url <> ''
