WITH tries AS (
    SELECT call_id, attempt, http_status, body, coalesce(http_status NOT BETWEEN 400 AND 599, false) AS succeeded
    FROM (SELECT DISTINCT call_id, unnest([1, 2, 3]) AS attempt FROM service_replies)
    LEFT JOIN (SELECT DISTINCT * FROM service_replies) USING (call_id, attempt)
)
SELECT call_id, attempt AS attempts, [0, 1, 3][attempt] AS wait_seconds, succeeded, http_status,
       CASE WHEN succeeded THEN body END AS body
FROM tries
WHERE succeeded OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY call_id)
