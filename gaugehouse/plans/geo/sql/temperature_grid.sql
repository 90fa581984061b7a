WITH near_rows AS (
    SELECT north, east, avg_temperature, (round(degrees(north) * 2) + unnest(range(-2, 3))) / 2 AS row_degrees
    FROM {{round_decimal}} JOIN {{placed_stations}} USING (station_sk)
    WHERE avg_temperature IS NOT NULL
), distances AS (
    SELECT *, round(2 * 6371000 * asin(least(1, sqrt(
                  sin((north - radians(row_degrees)) / 2) ^ 2
                  + cos(north) * cos(radians(row_degrees)) * sin((east - radians(column_degrees)) / 2) ^ 2
              )))) AS distance_m
    FROM (SELECT *, unnest(range(-360, 360)) / 2 AS column_degrees FROM near_rows WHERE abs(row_degrees) < 90)
)
SELECT row_degrees::DECIMAL(4, 1) AS grid_latitude, column_degrees::DECIMAL(4, 1) AS grid_longitude,
       count(*) AS stations,
       sum(avg_temperature / greatest(distance_m, 1000) ^ 2) / sum(1 / greatest(distance_m, 1000) ^ 2) AS temperature
FROM distances
WHERE distance_m <= 50000
GROUP BY ALL
