-- The station days that are forecast, with their own mean and that of the day before.
SELECT d.station_sk, d.observation_date AS forecast_date, p.mean AS previous_mean, d.mean AS actual
FROM {{daily_mean_temperatures}} d
JOIN {{daily_mean_temperatures}} p ON p.station_sk = d.station_sk AND p.observation_date = d.observation_date - 1
WHERE d.observation_date >= '2024-01-22'
