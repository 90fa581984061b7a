WITH flagged AS (
    SELECT *, coalesce(lag(wind_speed) OVER series >= 50
                       AND lag(observation_timestamp) OVER series + INTERVAL 6 HOUR >= observation_timestamp, false)
              AS continues
    FROM fact_observation WHERE wind_speed IS NOT NULL
    WINDOW series AS (PARTITION BY station_sk ORDER BY observation_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS episode
    FROM flagged WHERE wind_speed >= 50
)
SELECT station_sk, min(observation_timestamp) AS started_at, max(observation_timestamp) AS ended_at,
       count(*) AS readings, max(wind_speed) AS peak_wind_speed,
       first(observation_timestamp ORDER BY wind_speed DESC, observation_timestamp) AS peak_at
FROM numbered GROUP BY station_sk, episode
