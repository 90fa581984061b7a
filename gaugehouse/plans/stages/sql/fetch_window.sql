SELECT station_sk, coalesce(after_mark, lookback_start) AS window_start,
       TIMESTAMPTZ '2024-01-31 00:00:00Z' AS window_end
FROM {{interval_shift}}
