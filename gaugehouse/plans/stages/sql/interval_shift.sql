SELECT station_sk, last_observation_at, last_observation_at + INTERVAL 1 SECOND AS after_mark,
       TIMESTAMPTZ '2024-01-31 00:00:00Z' - INTERVAL 168 HOUR AS lookback_start
FROM dim_station
