SELECT station_sk, observation_timestamp, temperature, previous_temperature, next_temperature
FROM {{temperature_neighbours}}
WHERE previous_at >= observation_timestamp - INTERVAL 6 HOUR AND next_at <= observation_timestamp + INTERVAL 6 HOUR
  AND (temperature - previous_temperature > 10 AND temperature - next_temperature > 10
       OR previous_temperature - temperature > 10 AND next_temperature - temperature > 10)
