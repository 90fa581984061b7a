SELECT DISTINCT request_id, requested_at,
       timezone('UTC', date_trunc('week', timezone('UTC', requested_at))::TIMESTAMP - INTERVAL 7 DAY) AS week_start,
       week_start + INTERVAL 168 HOUR AS week_end
FROM station_requests
