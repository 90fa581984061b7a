WITH RECURSIVE readings AS MATERIALIZED (
    SELECT response_id, fetched_at, station_sk, observation_timestamp, temperature, wind_speed, humidity
    FROM {{accepted_elements}} JOIN dim_station ON station_id = requested_id
), runs AS MATERIALIZED (
    SELECT station_sk, response_id, max(observation_timestamp) AS newest,
           row_number() OVER (PARTITION BY station_sk ORDER BY fetched_at, response_id) AS turn
    FROM readings GROUP BY station_sk, fetched_at, response_id
), windows AS (
    SELECT station_sk, 1::BIGINT AS turn, window_start FROM {{fetch_window}}
    UNION ALL
    SELECT station_sk, turn + 1, if(newest >= window_start, newest + INTERVAL 1 SECOND, window_start)
    FROM windows JOIN runs USING (station_sk, turn)
)
SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity
FROM readings
JOIN runs USING (station_sk, response_id)
JOIN windows USING (station_sk, turn)
ANTI JOIN fact_observation USING (station_sk, observation_timestamp)
WHERE observation_timestamp >= window_start
