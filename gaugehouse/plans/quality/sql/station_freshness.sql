WITH newest AS (
    SELECT station_sk, max(observation_timestamp) AS newest_fact_at
    FROM fact_observation WHERE observation_timestamp <= '2024-01-31 00:00:00Z' GROUP BY ALL
), polls AS (
    SELECT requested_id AS station_id, max(fetched_at) AS last_polled_at
    FROM observation_responses WHERE fetched_at <= '2024-01-31 00:00:00Z' GROUP BY ALL
)
SELECT station_id, newest_fact_at,
       CASE WHEN newest_fact_at IS NULL THEN 'never'
            WHEN newest_fact_at >= '2024-01-29 00:00:00Z' THEN 'current'
            WHEN newest_fact_at >= '2024-01-24 00:00:00Z' THEN 'overdue' ELSE 'silent' END AS freshness,
       last_polled_at
FROM dim_station LEFT JOIN newest USING (station_sk) LEFT JOIN polls USING (station_id)
