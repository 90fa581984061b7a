-- The exact counts and all response times per hour and resource.
SELECT date_trunc('hour', sent_at) AS hour_at,
       if(endpoint LIKE '%/observations/', 'observations', 'station') AS resource,
       count(*) AS tries, count(*) FILTER (attempt > 1) AS retries, count(*) - count(http_status) AS timeouts,
       list(elapsed_ms) FILTER (http_status IS NOT NULL) AS all_times
FROM (SELECT DISTINCT * FROM service_replies)
GROUP BY ALL
