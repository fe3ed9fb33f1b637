-- fetch_metadata: the latest stored response of each pending title, or 'no response'.
WITH pending AS (
    SELECT DISTINCT regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title
    FROM revenues_per_day
    WHERE regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN (SELECT Title FROM film)
       OR (SELECT count(*) FROM film) = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY requested_title ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM lookup_responses
)
SELECT p.title AS requested_title, r.body AS body,
       CASE WHEN r.request_id IS NULL THEN 'no response' ELSE r.error END AS error
FROM pending p LEFT JOIN ranked r ON r.requested_title = p.title AND r.rn = 1
