WITH seen AS (
    SELECT requested_id AS station_id, count(*) AS seen, count(*) FILTER (NOT accepted) AS rejected
    FROM {{checked_collections}} GROUP BY ALL
), appended AS (
    SELECT station_sk, count(*) AS appended, max(observation_timestamp) AS newest_loaded_at
    FROM {{load_observations}} GROUP BY ALL
), marks AS (
    SELECT station_sk, last_observation_at AS new_mark FROM {{advance_watermark}}
)
SELECT station_sk, coalesce(seen, 0) AS responses, coalesce(rejected, 0) AS rejected_responses,
       coalesce(appended, 0) AS loaded_rows, loaded_rows > 0 AS loaded, newest_loaded_at,
       last_observation_at AS old_mark, new_mark
FROM dim_station JOIN marks USING (station_sk) LEFT JOIN seen USING (station_id) LEFT JOIN appended USING (station_sk)
