WITH members AS (
    SELECT requested_id, fetched_at, unnest(json_keys(properties)) AS field,
           unnest(json_type(properties, '$.*')) AS type_name
    FROM {{checked_elements}} WHERE json_type(properties) = 'OBJECT'
)
SELECT field, json_type, count(*) AS occurrences, count(DISTINCT requested_id) AS requested_ids,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
       field IN ('timestamp', 'temperature', 'windSpeed', 'relativeHumidity') AS is_loaded
FROM (SELECT *, {{json_type_names}}[type_name] AS json_type FROM members)
GROUP BY ALL
