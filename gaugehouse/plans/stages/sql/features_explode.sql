SELECT response_id, position, {{json_type_names}}[coalesce(json_type(feature), 'NULL')] AS json_type
FROM {{checked_elements}}
