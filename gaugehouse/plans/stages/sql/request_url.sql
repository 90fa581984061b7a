SELECT requested_id, unnest(['station', 'observations']) AS resource, unnest([station_url, observations_url]) AS url
FROM {{plan_requests}}
