WITH RECURSIVE runs AS MATERIALIZED (
    SELECT response_id, station_sk, fetched_at, accepted,
           row_number() OVER (PARTITION BY station_sk ORDER BY fetched_at, response_id) AS turn
    FROM {{checked_collections}} JOIN dim_station ON station_id = requested_id
), instants AS MATERIALIZED (
    SELECT e.response_id, list(e.observation_timestamp) AS sent, list(f.observation_timestamp) AS stored
    FROM {{accepted_elements}} e
    JOIN runs r USING (response_id)
    LEFT JOIN fact_observation f ON f.station_sk = r.station_sk AND f.observation_timestamp = e.observation_timestamp
    GROUP BY ALL
), played AS (
    SELECT NULL::BIGINT AS response_id, station_sk, NULL::TIMESTAMPTZ AS window_start, NULL::VARCHAR AS outcome,
           0::BIGINT AS loaded_rows, last_observation_at AS mark_after, 0::BIGINT AS turn
    FROM dim_station
    UNION ALL
    SELECT response_id, station_sk, start, verdict, if(verdict = 'loaded', len(due), 0),
           if(verdict = 'loaded', list_max(due), mark), turn
    FROM (
        SELECT *, CASE WHEN NOT accepted THEN 'rejected' WHEN coalesce(len(due), 0) = 0 THEN 'empty'
                       WHEN list_has_any(due, stored) THEN 'duplicate' ELSE 'loaded' END AS verdict
        FROM (
            SELECT *, [t FOR t IN sent IF t BETWEEN start AND fetched_at] AS due
            FROM (
                SELECT r.*, sent, stored, p.mark_after AS mark,
                       coalesce(p.mark_after + INTERVAL 1 SECOND, fetched_at - INTERVAL 168 HOUR) AS start
                FROM played p
                JOIN runs r ON r.station_sk = p.station_sk AND r.turn = p.turn + 1
                LEFT JOIN instants i ON i.response_id = r.response_id
            )
        )
    )
)
SELECT * EXCLUDE (turn) FROM played WHERE turn > 0
