-- Every distinct observation response, and whether it is free of faults.
SELECT *, response_id NOT IN (SELECT response_id FROM {{observation_violations}}) AS accepted
FROM {{observation_bodies}}
