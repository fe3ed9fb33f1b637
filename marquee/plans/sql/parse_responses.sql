-- parse_responses: every stored response classified, with Title and imdbID of found documents.
WITH s AS (
    SELECT request_id, requested_title, body, CASE WHEN error IS NOT NULL THEN 'fetch_error'
       WHEN body IS NULL THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'False' THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
            AND json_type(body, '$.Title') = 'VARCHAR' AND length(json_extract_string(body, '$.Title')) > 0 THEN 'ok'
       ELSE 'malformed' END AS status FROM lookup_responses
)
SELECT request_id, requested_title, status,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.Title') END AS film_title,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.imdbID') END AS imdb_id
FROM s
