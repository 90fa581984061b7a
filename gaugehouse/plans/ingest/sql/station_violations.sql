SELECT response_id, requested_id, reason FROM {{checked_stations}} WHERE reason IS NOT NULL
