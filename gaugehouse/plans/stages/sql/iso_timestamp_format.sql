SELECT station_sk,
       replace(strftime(timezone('UTC', window_start), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS range_start,
       strftime(timezone('UTC', window_end), '%Y-%m-%dT%H:%M:%S+00:00') AS range_end
FROM {{fetch_window}}
