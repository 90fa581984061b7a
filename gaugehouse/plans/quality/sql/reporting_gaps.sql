WITH intervals AS (
    SELECT station_sk,
           lag(observation_timestamp) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS gap_start,
           observation_timestamp AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM fact_observation
    QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT station_sk, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual_interval_us
    FROM intervals GROUP BY ALL
)
SELECT station_sk, gap_start, gap_end, usual_interval_us
FROM intervals JOIN usual USING (station_sk)
WHERE micros > 3 * usual_interval_us
