WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM {{station_distances}} WHERE distance_m <= 5000
), reached AS (
    SELECT station_sk, station_sk AS member FROM dim_station
    UNION
    SELECT r.station_sk, neighbour_sk FROM reached r JOIN links l ON l.station_sk = r.member
)
SELECT station_sk, min(member) AS group_sk, count(*) AS group_size FROM reached GROUP BY ALL
