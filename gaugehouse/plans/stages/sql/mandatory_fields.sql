SELECT 'station' AS resource, response_id, requested_id, -1 AS position, reason FROM {{station_violations}}
UNION ALL
SELECT 'observations', response_id, requested_id, position, reason FROM {{observation_violations}}
