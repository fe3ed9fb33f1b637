-- unmatched_revenue_report: reference definition over the raw tables.
WITH rr AS (
  SELECT v.revenue, regexp_replace(regexp_replace(v.title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ct,
         CASE WHEN v.distributor IS NULL THEN 'null_distributor'
              WHEN NOT EXISTS (SELECT 1 FROM film f WHERE f.Title = regexp_replace(regexp_replace(v.title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) THEN 'unknown_title'
              ELSE 'matched' END AS reason
  FROM revenues_per_day v
)
SELECT reason, count(*) AS rows, CAST(SUM(revenue) AS BIGINT) AS revenue, count(DISTINCT ct) AS titles FROM rr GROUP BY reason
