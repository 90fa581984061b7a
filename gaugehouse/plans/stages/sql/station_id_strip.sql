SELECT DISTINCT request_id, raw_id,
       nullif(regexp_replace(raw_id, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '') AS requested_id
FROM station_requests
