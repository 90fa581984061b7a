WITH winners AS (
    SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity
    FROM {{sound_staged_readings}} SEMI JOIN dim_station USING (station_sk)
    QUALIFY row_number() OVER (PARTITION BY station_sk, observation_timestamp
                               ORDER BY received_at DESC, staged_id DESC) = 1
)
SELECT w.*,
       CASE WHEN f.station_sk IS NULL THEN 'inserted'
            WHEN (w.temperature, w.wind_speed, w.humidity) IS DISTINCT FROM (f.temperature, f.wind_speed, f.humidity)
                THEN 'updated'
            ELSE 'kept' END AS action
FROM winners w LEFT JOIN fact_observation f USING (station_sk, observation_timestamp)
UNION ALL
SELECT *, 'kept' FROM fact_observation ANTI JOIN winners USING (station_sk, observation_timestamp)
