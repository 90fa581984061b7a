-- Every element of every readable collection with its typed values and its first fault.
WITH elements AS (
    SELECT response_id, requested_id, fetched_at,
           (generate_subscripts(features, 1) - 1)::INT AS position, unnest(features) AS feature
    FROM {{observation_bodies}}
), members AS (
    SELECT *,
           json_extract(feature, '$.properties') AS properties,
           json_extract_string(feature, '$.properties.timestamp') AS stamp,
           json_extract(feature, ['$.properties.temperature', '$.properties.windSpeed',
                                  '$.properties.relativeHumidity']) AS measurements
    FROM elements
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(stamp || if(regexp_matches(stamp, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
           END AS observation_timestamp,
           [TRY_CAST(json_extract_string(m, '$.value') AS DOUBLE) FOR m IN measurements] AS numbers,
           [json_type(m) NOT IN ('OBJECT', 'NULL')
                OR json_type(m, '$.value') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            FOR m IN measurements] AS mistyped
    FROM members
), judged AS (
    SELECT *,
           CASE WHEN json_type(properties) IS DISTINCT FROM 'OBJECT' OR len(json_keys(properties)) = 0
                     THEN 'no_properties'
                WHEN coalesce(stamp, '') = '' THEN 'no_timestamp'
                WHEN observation_timestamp IS NULL THEN 'bad_timestamp'
                WHEN list_bool_or(mistyped) THEN 'not_a_number'
                WHEN list_max([abs(n) FOR n IN numbers]) >= 999.995::DOUBLE THEN 'overflow'
           END AS own_fault
    FROM typed
)
SELECT *,
       TRY_CAST(printf('%.2f', numbers[1]) AS DECIMAL(5, 2)) AS temperature,
       TRY_CAST(printf('%.2f', numbers[2]) AS DECIMAL(5, 2)) AS wind_speed,
       TRY_CAST(printf('%.2f', numbers[3]) AS DECIMAL(5, 2)) AS humidity,
       coalesce(own_fault, CASE WHEN row_number() OVER same_instant > 1 THEN 'repeated_instant' END) AS reason
FROM judged
WINDOW same_instant AS (PARTITION BY response_id, own_fault, observation_timestamp ORDER BY position)
