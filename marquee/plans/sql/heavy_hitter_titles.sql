-- heavy_hitter_titles: reference definition over the raw tables.
WITH c AS (SELECT regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title, count(*) AS rows_approx FROM revenues_per_day GROUP BY 1)
SELECT title, rows_approx FROM c WHERE title IS NOT NULL AND rows_approx >= 0.01 * (SELECT count(*) FROM revenues_per_day)
