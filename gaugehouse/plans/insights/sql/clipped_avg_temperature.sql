WITH RECURSIVE passes AS (
    SELECT station_sk, count(*) AS readings, 0 AS rounds, list((temperature * 100)::HUGEINT) AS kept
    FROM {{week_range_join}} WHERE temperature IS NOT NULL GROUP BY station_sk
    UNION ALL
    SELECT station_sk, readings, rounds + 1,
           [v FOR v IN kept IF (n * v - s) * (n * v - s) <= 9 * (n * q - s * s)] AS rest
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([v * v FOR v IN kept]) AS q FROM passes)
    WHERE len(rest) < n
)
SELECT station_sk, readings, readings - len(kept) AS dropped, rounds,
       (round(list_sum(kept) / len(kept)) / 100)::DECIMAL(5, 2) AS clipped_avg
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY station_sk)
