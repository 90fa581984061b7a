WITH hours AS (
    SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', observation_timestamp)) + to_hours(unnest(range(7))))
              AS hour_at
    FROM {{temperature_neighbours}}
)
SELECT station_sk, hour_at, temperature::DOUBLE AS temperature, false AS interpolated
FROM hours WHERE hour_at = observation_timestamp
UNION ALL
SELECT station_sk, hour_at,
       temperature + (next_temperature - temperature)::DOUBLE * (epoch_us(hour_at) - epoch_us(observation_timestamp))
                     / (epoch_us(next_at) - epoch_us(observation_timestamp)),
       true
FROM hours
WHERE hour_at > observation_timestamp AND hour_at < next_at AND next_at <= observation_timestamp + INTERVAL 6 HOUR
