SELECT d.* REPLACE (coalesce(newest, last_observation_at) AS last_observation_at)
FROM dim_station d
LEFT JOIN (SELECT station_sk, max(observation_timestamp) AS newest FROM {{incremental_filter}} GROUP BY ALL)
    USING (station_sk)
