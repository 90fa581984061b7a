SELECT response_id, position, requested_id, reason FROM {{checked_elements}} WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, -1, requested_id, 'malformed' FROM {{observation_bodies}} WHERE malformed
