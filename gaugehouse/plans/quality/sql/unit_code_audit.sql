WITH sent AS (
    SELECT requested_id, unnest(['temperature', 'windSpeed', 'relativeHumidity']) AS measurement,
           unnest(['wmoUnit:degC', 'wmoUnit:km_h-1', 'wmoUnit:percent']) AS assumed,
           unnest(measurements) AS m, unnest(numbers) AS number
    FROM {{accepted_elements}}
)
SELECT requested_id, measurement, unit_code, count(*) AS value_count, nullif(unit_code, '') = assumed AS as_assumed
FROM (
    SELECT *, if(json_type(m, '$.unitCode') = 'VARCHAR', json_extract_string(m, '$.unitCode'), '') AS unit_code
    FROM sent
)
WHERE number IS NOT NULL
GROUP BY ALL
