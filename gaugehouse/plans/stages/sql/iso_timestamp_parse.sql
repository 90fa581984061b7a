SELECT response_id, position, stamp AS sent_text, observation_timestamp
FROM {{checked_elements}}
WHERE json_type(properties, '$.timestamp') = 'VARCHAR'
