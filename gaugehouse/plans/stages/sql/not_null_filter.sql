SELECT station_sk, observation_timestamp, wind_speed FROM {{trailing_days_filter}} WHERE wind_speed IS NOT NULL
