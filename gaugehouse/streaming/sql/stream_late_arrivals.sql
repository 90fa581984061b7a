SELECT staged_id, station_sk, observation_timestamp,
       greatest(last_observation_at, max(observation_timestamp) OVER earlier) AS mark_at_arrival
FROM (SELECT DISTINCT * FROM staged_observations) JOIN dim_station USING (station_sk)
WINDOW earlier AS (PARTITION BY station_sk ORDER BY received_at, staged_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY observation_timestamp < mark_at_arrival + INTERVAL 1 SECOND
