WITH sent AS (
    SELECT *, [if(json_type(m, '$.unitCode') = 'VARCHAR', json_extract_string(m, '$.unitCode'), '')
               FOR m IN measurements] AS units
    FROM {{accepted_elements}}
), converted AS (
    SELECT *,
           CASE WHEN units[1] IN ('', 'wmoUnit:degC') THEN numbers[1]
                WHEN units[1] = 'wmoUnit:degF' THEN (numbers[1] - 32) * (5::DOUBLE / 9)
                WHEN units[1] = 'wmoUnit:K' THEN numbers[1] - 273.15 END AS celsius,
           CASE WHEN units[2] IN ('', 'wmoUnit:km_h-1') THEN numbers[2]
                WHEN units[2] = 'wmoUnit:m_s-1' THEN numbers[2] * 3.6
                WHEN units[2] = 'wmoUnit:kt' THEN numbers[2] * 1.852 END AS km_per_hour,
           CASE WHEN units[3] IN ('', 'wmoUnit:percent') THEN numbers[3] END AS per_cent
    FROM sent
)
SELECT response_id, position, requested_id, observation_timestamp,
       TRY_CAST(printf('%.2f', celsius) AS DECIMAL(5, 2)) AS temperature,
       TRY_CAST(printf('%.2f', km_per_hour) AS DECIMAL(5, 2)) AS wind_speed,
       TRY_CAST(printf('%.2f', per_cent) AS DECIMAL(5, 2)) AS humidity,
       (numbers[1] IS NOT NULL AND units[1] NOT IN ('', 'wmoUnit:degC'))
           OR (numbers[2] IS NOT NULL AND units[2] NOT IN ('', 'wmoUnit:km_h-1'))
           OR (numbers[3] IS NOT NULL AND units[3] NOT IN ('', 'wmoUnit:percent')) AS foreign_units
FROM converted
