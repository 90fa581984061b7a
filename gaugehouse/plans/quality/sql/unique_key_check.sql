SELECT station_sk, observation_timestamp, count(DISTINCT staged_id) AS staged_rows,
       bool_or(staged_id IS NULL) AS already_stored, count(DISTINCT (temperature, wind_speed, humidity)) AS versions
FROM (SELECT * FROM staged_observations UNION ALL BY NAME SELECT * FROM fact_observation)
WHERE station_sk IS NOT NULL AND observation_timestamp IS NOT NULL
GROUP BY ALL
HAVING staged_rows + already_stored::INT > 1
