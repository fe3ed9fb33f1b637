-- lookup_retry_queue: pending titles whose latest response is a fetch error or malformed.
WITH pending AS (
    SELECT DISTINCT regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title
    FROM revenues_per_day
    WHERE regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN (SELECT Title FROM film)
       OR (SELECT count(*) FROM film) = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY requested_title ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM lookup_responses
),
fetched AS (
    SELECT p.title AS title, r.body AS body, CASE WHEN r.request_id IS NULL THEN 'no response' ELSE r.error END AS error
    FROM pending p LEFT JOIN ranked r ON r.requested_title = p.title AND r.rn = 1
),
st AS (SELECT title, CASE WHEN error IS NOT NULL THEN 'fetch_error'
       WHEN body IS NULL THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'False' THEN 'not_found'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
            AND json_type(body, '$.Title') = 'VARCHAR' AND length(json_extract_string(body, '$.Title')) > 0 THEN 'ok'
       ELSE 'malformed' END AS last_status FROM fetched)
SELECT st.title, st.last_status, (SELECT count(*) FROM lookup_responses l WHERE l.requested_title = st.title) AS attempts
FROM st WHERE last_status IN ('fetch_error', 'malformed')
