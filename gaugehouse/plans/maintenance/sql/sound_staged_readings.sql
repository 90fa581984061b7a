-- The distinct staged readings that have a whole key and measurements within range.
SELECT DISTINCT staged_id, station_sk, observation_timestamp, received_at,
       TRY_CAST(s.temperature AS DECIMAL(5, 2)) AS temperature,
       TRY_CAST(s.wind_speed AS DECIMAL(5, 2)) AS wind_speed,
       TRY_CAST(s.humidity AS DECIMAL(5, 2)) AS humidity
FROM staged_observations s
WHERE station_sk IS NOT NULL AND observation_timestamp IS NOT NULL
  AND greatest(abs(s.temperature), abs(s.wind_speed), abs(s.humidity), 0) <= 999.99
