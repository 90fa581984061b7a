SELECT source_table, station_sk, count(*) AS orphan_rows, min(t) AS first_at, max(t) AS last_at
FROM (
    SELECT 'fact_observation' AS source_table, station_sk, observation_timestamp AS t FROM fact_observation
    UNION ALL
    SELECT 'staged_observations', station_sk, observation_timestamp FROM (SELECT DISTINCT * FROM staged_observations)
    UNION ALL
    SELECT 'station_updates', station_sk, updated_at FROM (SELECT DISTINCT * FROM station_updates)
)
WHERE station_sk IS NOT NULL AND station_sk NOT IN (SELECT station_sk FROM dim_station)
GROUP BY ALL
