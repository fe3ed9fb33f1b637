-- revenue_reconciliation: over the tables of _warehouse.sql.
, rr AS (
  SELECT v.*, CASE WHEN v.distributor IS NULL THEN 'null_distributor'
                   WHEN NOT EXISTS (SELECT 1 FROM film f WHERE f.Title = regexp_replace(regexp_replace(v.title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) THEN 'unknown_title'
                   ELSE 'matched' END AS reason
  FROM revenues_per_day v
)
SELECT count(*) AS raw_rows, CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS raw_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE reason = 'matched'), 0) AS BIGINT) AS matched_revenue,
       count(*) FILTER (WHERE reason <> 'matched') AS dropped_rows,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE reason <> 'matched'), 0) AS BIGINT) AS dropped_revenue,
       (SELECT count(*) FROM fact_daily_revenue) AS fact_rows,
       (SELECT CAST(COALESCE(SUM(revenue), 0) AS BIGINT) FROM fact_daily_revenue) AS fact_revenue,
       (SELECT CAST(COALESCE(SUM(revenue), 0) AS BIGINT) FROM fact_daily_revenue) - CAST(COALESCE(SUM(revenue) FILTER (WHERE reason = 'matched'), 0) AS BIGINT) AS fanout_revenue
FROM rr
