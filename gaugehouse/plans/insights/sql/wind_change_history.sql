WITH members AS (
    SELECT station_sk, wind_speed, timezone('UTC', observation_timestamp) AS t,
           t::DATE + unnest(range(8))::INT AS report_date
    FROM fact_observation WHERE wind_speed IS NOT NULL
), steps AS (
    SELECT *, wind_speed - lag(wind_speed) OVER (PARTITION BY station_sk, report_date ORDER BY t) AS change
    FROM members WHERE t BETWEEN report_date - 7 AND report_date
)
SELECT station_id, report_date, count(*) AS steps, max(change) AS max_wind_speed_change
FROM steps JOIN dim_station USING (station_sk) WHERE change IS NOT NULL GROUP BY ALL
