WITH facts AS (SELECT * FROM fact_observation UNION ALL BY NAME SELECT * FROM {{load_observations}})
SELECT station_sk, count(observation_timestamp) AS fact_rows, max(observation_timestamp) AS newest_fact_at,
       last_observation_at
FROM {{advance_watermark}} LEFT JOIN facts USING (station_sk)
GROUP BY ALL
