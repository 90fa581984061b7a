WITH RECURSIVE documents AS MATERIALIZED {{flatten_station_documents}},
links AS MATERIALIZED (
    SELECT requested_id AS a, station_id AS b FROM documents UNION SELECT station_id, requested_id FROM documents
), reached AS (
    SELECT a AS alias_id, a AS member FROM links
    UNION
    SELECT alias_id, b FROM reached JOIN links ON a = member
)
SELECT alias_id, last(station_id ORDER BY fetched_at NULLS FIRST, response_id) AS current_id,
       count(DISTINCT member) AS group_size
FROM reached LEFT JOIN documents ON station_id = member
GROUP BY ALL
