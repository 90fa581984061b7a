SELECT response_id, position, measurement, sent_value,
       TRY_CAST(printf('%.2f', sent_value) AS DECIMAL(5, 2)) AS stored_value
FROM (
    SELECT response_id, position, unnest(['temperature', 'windSpeed', 'relativeHumidity']) AS measurement,
           unnest(measurements) AS sent, unnest(numbers) AS sent_value
    FROM {{checked_elements}}
)
WHERE json_type(sent, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
