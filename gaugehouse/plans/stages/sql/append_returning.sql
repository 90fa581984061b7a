SELECT station_sk, observation_timestamp FROM {{append_station_batches}}
