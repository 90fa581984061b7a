SELECT window_start, resource, count(*) AS tries, count(*) FILTER (failed) AS failures, failures * 2 > tries AS alert
FROM (
    SELECT timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', sent_at))
                           - to_minutes(unnest([0, 15, 30, 45])))
               AS window_start,
           if(ends_with(endpoint, '/observations/'), 'observations', 'station') AS resource,
           http_status IS NULL OR http_status BETWEEN 400 AND 599 AS failed
    FROM (SELECT DISTINCT * FROM service_replies)
)
GROUP BY window_start, resource
