-- export_revenue_tracker: over the tables of _warehouse.sql.
, tracker AS (
  SELECT x.date AS date, d.title AS title,
         CAST(SUM(COALESCE(CASE WHEN regexp_full_match(regexp_replace(x.theaters, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(x.theaters, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END, 0)) AS BIGINT) AS theaters,
         CAST(SUM(COALESCE(x.revenue, 0)) AS BIGINT) AS revenue
  FROM fact_daily_revenue x JOIN dim_film d ON x.dim_film_id = d.id
  GROUP BY 1, 2
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, date, title, theaters, revenue FROM tracker
