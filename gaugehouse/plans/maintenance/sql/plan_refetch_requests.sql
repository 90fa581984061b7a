WITH found AS (
    SELECT station_id AS requested_id, gap_start AS start_at, gap_end AS until
    FROM {{reporting_gaps}} JOIN dim_station USING (station_sk)
    UNION ALL
    SELECT requested_id, window_start, oldest_at FROM {{truncated_response_audit}} WHERE may_skip_readings
), holes AS (
    SELECT requested_id, start_at, least(until, TIMESTAMPTZ '2024-01-31 00:00:00Z') AS end_at
    FROM found WHERE start_at < end_at
), beginnings AS (
    SELECT DISTINCT requested_id, start_at FROM holes h
    WHERE NOT EXISTS (
        FROM holes earlier
        WHERE earlier.requested_id = h.requested_id AND earlier.start_at < h.start_at
          AND earlier.end_at + INTERVAL 6 HOUR >= h.start_at
    )
), merged AS (
    SELECT h.requested_id, b.start_at, max(h.end_at) AS end_at, count(*) AS holes
    FROM holes h ASOF JOIN beginnings b ON h.requested_id = b.requested_id AND h.start_at >= b.start_at
    GROUP BY ALL
), written AS (
    SELECT *, [url_encode(replace(strftime(timezone('UTC', bound), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''))
               FOR bound IN [start_at, end_at]] AS bounds
    FROM merged
)
SELECT requested_id, start_at, end_at, holes,
       'https://stations.example/stations/' || requested_id || '/observations/?start=' || bounds[1]
           || '&end=' || bounds[2] AS url
FROM written
