WITH entries AS (
    SELECT 'warmest' AS board, station_sk, avg_temperature AS value, -value AS badness FROM {{round_decimal}}
    UNION ALL SELECT 'coldest', station_sk, avg_temperature, avg_temperature FROM {{round_decimal}}
    UNION ALL SELECT 'wind_change', station_sk, max(change), -max(change) FROM {{decimal_delta}} GROUP BY ALL
)
SELECT board, station_id, station_timezone,
       (row_number() OVER (PARTITION BY board, station_timezone ORDER BY badness, station_sk))::INT AS place, value
FROM entries JOIN dim_station USING (station_sk)
WHERE value IS NOT NULL
QUALIFY place <= 5
