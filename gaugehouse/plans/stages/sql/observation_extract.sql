SELECT response_id, position, requested_id, observation_timestamp, temperature, wind_speed, humidity
FROM {{accepted_elements}}
