SELECT d.*, count(observation_timestamp) AS fact_rows, min(observation_timestamp) AS first_observation_at,
       max(observation_timestamp) AS newest_fact_at
FROM dim_station d LEFT JOIN fact_observation USING (station_sk)
GROUP BY ALL
