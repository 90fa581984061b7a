WITH averages AS (
    SELECT station_sk, avg_temperature FROM {{round_decimal}} JOIN {{placed_stations}} USING (station_sk)
    WHERE avg_temperature IS NOT NULL
), around AS (
    SELECT d.station_sk, count(*) AS n, list(avg_temperature ORDER BY avg_temperature) AS seen
    FROM {{station_distances}} d JOIN averages a ON a.station_sk = neighbour_sk
    WHERE distance_m <= 50000
    GROUP BY ALL
)
SELECT station_sk, avg_temperature, coalesce(n, 0) AS neighbours,
       CASE WHEN n >= 3 THEN ((seen[(n + 1) // 2] + seen[n // 2 + 1]) * 0.5)::DECIMAL(6, 3) END AS neighbour_median,
       avg_temperature - neighbour_median AS deviation, coalesce(abs(deviation) > 5, false) AS suspect
FROM averages LEFT JOIN around USING (station_sk)
