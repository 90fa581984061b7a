SELECT requested_id, warning, count(*) AS occurrences
FROM (
    SELECT requested_id, unnest(['name_or_timezone', 'coordinates']) AS warning,
           unnest([coalesce(station_name, '') = '' OR coalesce(station_timezone, '') = '',
                   NOT has_coordinates]) AS lacks
    FROM {{checked_stations}} WHERE reason IS NULL
    UNION ALL
    SELECT requested_id, unnest(['temperature', 'windSpeed', 'relativeHumidity']), unnest(numbers) IS NULL
    FROM {{accepted_elements}}
)
WHERE lacks
GROUP BY ALL
