SELECT requested_id,
       'https://stations.example/stations/' || requested_id AS station_url,
       station_url || '/observations/' AS observations_url,
       last_observation_at IS NULL AS is_first_load,
       coalesce(range_start, '2024-01-24T00:00:00+00:00') AS range_start,
       '2024-01-31T00:00:00+00:00' AS range_end
FROM {{requested_ids}}
LEFT JOIN dim_station ON station_id = requested_id
LEFT JOIN {{iso_timestamp_format}} USING (station_sk)
