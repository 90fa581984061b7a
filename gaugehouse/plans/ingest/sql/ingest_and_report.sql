WITH resolved AS {{station_key_lookup}},
stored AS (
    SELECT station_id, observation_timestamp, temperature, wind_speed
    FROM fact_observation JOIN dim_station USING (station_sk)
), appended AS (
    SELECT requested_id, station_id, observation_timestamp, temperature, wind_speed
    FROM {{accepted_elements}}
    JOIN resolved USING (requested_id)
    ANTI JOIN stored USING (station_id, observation_timestamp)
    WHERE station_id IS NOT NULL
      AND observation_timestamp >= coalesce(last_observation_at + INTERVAL 1 SECOND, '2024-01-24 00:00:00Z')
      AND observation_timestamp <= '2024-01-31 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY station_id, observation_timestamp ORDER BY fetched_at, response_id) = 1
), facts AS (
    SELECT * FROM stored UNION ALL SELECT * EXCLUDE (requested_id) FROM appended
), averages AS (
    SELECT station_id AS requested_id, (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS mean
    FROM facts
    WHERE observation_timestamp BETWEEN '2024-01-22 00:00:00Z' AND '2024-01-29 00:00:00Z'
    GROUP BY ALL
), steps AS (
    SELECT station_id AS requested_id,
           wind_speed - lag(wind_speed) OVER (PARTITION BY station_id ORDER BY observation_timestamp) AS change
    FROM facts
    WHERE observation_timestamp >= '2024-01-24 00:00:00Z' AND wind_speed IS NOT NULL
), verdicts AS (
    SELECT requested_id, last(accepted ORDER BY fetched_at, response_id) AS accepted
    FROM {{checked_collections}} GROUP BY ALL
)
SELECT requested_id,
       CASE WHEN station_id IS NULL THEN 'station_failed' WHEN NOT accepted THEN 'observations_failed' ELSE 'ok' END
           AS status,
       station_id, coalesce(appended, 0) AS loaded_rows,
       CASE WHEN status = 'ok' THEN mean END AS avg_temperature,
       CASE WHEN status = 'ok' THEN change END AS max_wind_speed_change
FROM resolved
LEFT JOIN verdicts USING (requested_id)
LEFT JOIN averages USING (requested_id)
LEFT JOIN (SELECT requested_id, max(change) AS change FROM steps GROUP BY ALL) USING (requested_id)
LEFT JOIN (SELECT requested_id, count(*) AS appended FROM appended GROUP BY ALL) USING (requested_id)
