SELECT response_id, requested_id, fetched_at, json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       coalesce(len(features), 0)::INT AS elements
FROM {{observation_bodies}}
