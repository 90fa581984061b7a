SELECT response_id, position, requested_id, observation_timestamp, temperature, wind_speed, humidity,
       count(reason) OVER (PARTITION BY response_id) = 0 AS response_ok
FROM {{checked_elements}}
QUALIFY reason IS NULL
