SELECT station_sk, station_id, station_name, last_observation_at, count(observation_timestamp) AS fact_rows,
       max(observation_timestamp) AS newest_fact_at, sum(temperature)::DECIMAL(20, 2) AS temperature_sum
FROM dim_station LEFT JOIN fact_observation USING (station_sk)
WHERE length(station_id) <= 100 AND greatest(length(station_name), length(station_timezone), 0) <= 500
GROUP BY ALL
