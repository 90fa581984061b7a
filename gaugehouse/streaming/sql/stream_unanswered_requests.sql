SELECT request_id, q.requested_id, min(fetched_at) AS answered_at, answered_at IS NULL AS reschedule
FROM station_requests
JOIN {{station_id_strip}} q USING (request_id)
LEFT JOIN observation_responses r
    ON r.requested_id = q.requested_id AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
WHERE q.requested_id IS NOT NULL
GROUP BY request_id, q.requested_id
