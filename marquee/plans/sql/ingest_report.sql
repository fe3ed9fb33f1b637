-- ingest_report: stored lookup outcomes per status.
WITH s AS (SELECT requested_title, CASE WHEN error IS NOT NULL THEN 'fetch_error'
       WHEN body IS NULL THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'False' THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
            AND json_type(body, '$.Title') = 'VARCHAR' AND length(json_extract_string(body, '$.Title')) > 0 THEN 'ok'
       ELSE 'malformed' END AS status FROM lookup_responses)
SELECT status, count(*) AS requests, count(DISTINCT requested_title) AS titles FROM s GROUP BY status
