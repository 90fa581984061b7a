SELECT station_sk, (row_number() OVER (PARTITION BY station_sk ORDER BY distance_m, neighbour_sk))::INT AS place,
       neighbour_sk, distance_m
FROM {{station_distances}}
QUALIFY place <= 3
