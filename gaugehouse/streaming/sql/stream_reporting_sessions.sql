WITH flagged AS (
    SELECT *,
           received_at > lag(received_at) OVER (PARTITION BY station_sk ORDER BY received_at) + INTERVAL 7 HOUR AS opens
    FROM (SELECT DISTINCT * FROM staged_observations) WHERE station_sk IS NOT NULL
)
SELECT station_sk, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS staged_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_sk ORDER BY received_at) AS number FROM flagged)
GROUP BY station_sk, number
