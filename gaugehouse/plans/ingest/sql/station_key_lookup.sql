WITH documents AS (
    SELECT requested_id, response_id, reason, CASE WHEN reason IS NULL THEN station_id END AS station_id
    FROM {{checked_stations}}
    QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT requested_id,
       CASE WHEN response_id IS NULL THEN 'no_document' WHEN reason IS NOT NULL THEN 'invalid_document'
            WHEN station_id = requested_id THEN 'same_id' ELSE 'other_id' END AS resolution,
       station_id, station_sk, last_observation_at
FROM {{requested_ids}} LEFT JOIN documents USING (requested_id) LEFT JOIN dim_station USING (station_id)
