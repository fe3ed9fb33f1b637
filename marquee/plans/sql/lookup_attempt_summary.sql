-- lookup_attempt_summary: attempts, first and last fetch, latest status and any success per requested title.
WITH s AS (SELECT *, CASE WHEN error IS NOT NULL THEN 'fetch_error'
       WHEN body IS NULL THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'False' THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
            AND json_type(body, '$.Title') = 'VARCHAR' AND length(json_extract_string(body, '$.Title')) > 0 THEN 'ok'
       ELSE 'malformed' END AS status FROM lookup_responses),
r AS (SELECT *, row_number() OVER (PARTITION BY requested_title ORDER BY fetched_at DESC, request_id DESC) AS rn FROM s)
SELECT requested_title, count(*) AS attempts, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       max(CASE WHEN rn = 1 THEN status END) AS last_status, bool_or(status = 'ok') AS ever_ok
FROM r GROUP BY requested_title
