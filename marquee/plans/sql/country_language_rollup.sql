-- country_language_rollup: over the tables of _warehouse.sql.
, fc AS (SELECT id, unnest(list_transform(string_split(country, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS country FROM dim_film),
fl AS (SELECT id, unnest(list_transform(string_split(language, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS language FROM dim_film),
t AS (SELECT fc.country, fl.language, CAST(year(x.date) AS INTEGER) AS year, x.revenue
      FROM fc JOIN fl ON fc.id = fl.id JOIN fact_daily_revenue x ON x.dim_film_id = fc.id)
SELECT 'country_language_year' AS level, country, language, year, CAST(SUM(revenue) AS BIGINT) AS revenue FROM t GROUP BY 2, 3, 4
UNION ALL SELECT 'country_language', country, language, NULL, CAST(SUM(revenue) AS BIGINT) FROM t GROUP BY 2, 3
UNION ALL SELECT 'country', country, NULL, NULL, CAST(SUM(revenue) AS BIGINT) FROM t GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, CAST(SUM(revenue) AS BIGINT) FROM t
