-- The first sound staged reading of each station and instant.
SELECT * FROM {{sound_staged_readings}}
QUALIFY row_number() OVER (PARTITION BY station_sk, observation_timestamp ORDER BY received_at, staged_id) = 1
