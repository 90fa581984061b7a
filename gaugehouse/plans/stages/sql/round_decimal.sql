-- In hundredths, a mean that ends in a half is exact as a double, and so rounds away from zero as it should.
SELECT station_sk, sum(temperature)::DECIMAL(18, 2) AS temperature_sum, count(temperature) AS temperature_readings,
       (round(sum(temperature) * 100 / count(temperature)) / 100)::DECIMAL(5, 2) AS avg_temperature
FROM {{week_range_join}}
GROUP BY ALL
