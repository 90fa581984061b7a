-- The haversine distance between every two stations, by brute force.
SELECT a.station_sk, b.station_sk AS neighbour_sk,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
       ))))::BIGINT AS distance_m
FROM {{placed_stations}} a JOIN {{placed_stations}} b ON a.station_sk <> b.station_sk
