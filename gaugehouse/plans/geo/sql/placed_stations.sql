-- The stations on the globe, with their position in radians.
SELECT station_sk, radians(latitude) AS north, radians(longitude) AS east
FROM dim_station
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
