-- Every distinct observation response with its parsed body.
SELECT response_id, requested_id, fetched_at,
       CASE WHEN json_valid(body) THEN body::JSON END AS document,
       json_type(document) IS DISTINCT FROM 'OBJECT'
           OR coalesce(json_type(document, '$.features'), 'NULL') NOT IN ('ARRAY', 'NULL') AS malformed,
       CASE WHEN NOT malformed THEN json_extract(document, '$.features[*]') END AS features
FROM (SELECT DISTINCT * FROM observation_responses)
