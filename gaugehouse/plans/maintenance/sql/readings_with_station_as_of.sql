SELECT station_sk, observation_timestamp, temperature, fetched_at AS document_at, station_name, latitude, longitude
FROM (SELECT f.*, station_id FROM fact_observation f JOIN dim_station USING (station_sk)) r
ASOF LEFT JOIN {{document_timeline}} d ON r.station_id = d.station_id AND observation_timestamp >= fetched_at
