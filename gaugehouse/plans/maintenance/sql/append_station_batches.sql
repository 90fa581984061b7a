-- A batch is accepted if each of its rows is the first sound one of a new key.
WITH insertable AS {{stream_deduplicate_readings}}
SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity
FROM insertable
ANTI JOIN (SELECT * FROM staged_observations ANTI JOIN insertable USING (staged_id)) USING (station_sk)
