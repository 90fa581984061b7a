SELECT response_id, requested_id, fetched_at, reason IS DISTINCT FROM 'malformed' AS is_object,
       {{json_type_names}}[coalesce(json_type(document, '$.properties'), 'NULL')] AS properties_type,
       {{json_type_names}}[coalesce(json_type(document, '$.geometry'), 'NULL')] AS geometry_type
FROM {{checked_stations}}
