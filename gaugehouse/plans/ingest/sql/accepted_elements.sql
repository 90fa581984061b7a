-- The elements of the responses that have no fault.
SELECT * FROM {{checked_elements}} QUALIFY count(reason) OVER (PARTITION BY response_id) = 0
