-- The distinct ids that were asked for.
SELECT DISTINCT requested_id FROM {{station_id_strip}} WHERE requested_id IS NOT NULL
