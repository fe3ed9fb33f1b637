-- country_language_revenue: over the tables of _warehouse.sql.
, film_rev AS (
  SELECT dim_film_id, SUM(revenue) AS revenue FROM fact_daily_revenue GROUP BY 1
)
, fc AS (SELECT id, unnest(list_transform(string_split(country, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS country FROM dim_film),
fl AS (SELECT id, unnest(list_transform(string_split(language, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS language FROM dim_film)
SELECT fc.country AS country, fl.language AS language, CAST(SUM(r.revenue) AS BIGINT) AS revenue
FROM fc JOIN fl ON fc.id = fl.id JOIN film_rev r ON r.dim_film_id = fc.id
GROUP BY 1, 2
