WITH days AS {{daily_mean_temperatures}},
pairs AS (
    SELECT n.station_sk, n.neighbour_sk, theirs.observation_date, theirs.mean AS neighbour_mean, own.mean AS own_mean
    FROM {{nearest_stations}} n
    JOIN days theirs ON theirs.station_sk = n.neighbour_sk
    LEFT JOIN days own ON own.station_sk = n.station_sk AND own.observation_date = theirs.observation_date
), learned AS (
    SELECT station_sk, neighbour_sk, avg(own_mean - neighbour_mean) AS difference,
           1 / (var_pop(own_mean - neighbour_mean) + 0.1) AS weight
    FROM pairs GROUP BY ALL HAVING count(own_mean) >= 3
)
SELECT station_sk, observation_date, count(*) AS stand_ins,
       sum(weight * (neighbour_mean + difference)) / sum(weight) AS estimated_temperature
FROM pairs JOIN learned USING (station_sk, neighbour_sk)
WHERE own_mean IS NULL
GROUP BY ALL
