WITH calls AS (
    SELECT requested_id, '/stations/' || requested_id || unnest(['', '/observations/']) AS endpoint
    FROM {{requested_ids}}
), recorded AS (
    SELECT endpoint, last(call_id ORDER BY sent_at, call_id) AS call_id
    FROM service_replies WHERE sent_at <= '2024-01-31 00:00:00Z' GROUP BY ALL
)
SELECT requested_id, endpoint, coalesce(attempts, 3) AS attempts, coalesce(wait_seconds, 3) AS wait_seconds,
       coalesce(succeeded, false) AS succeeded, http_status, body
FROM calls LEFT JOIN recorded USING (endpoint) LEFT JOIN {{fetch_with_retry}} USING (call_id)
