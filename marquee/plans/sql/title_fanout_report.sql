-- title_fanout_report: reference definition over the raw tables.
WITH f AS (SELECT Title AS title, count(*) AS films FROM film WHERE Title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
r AS (SELECT regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title, count(*) AS n FROM revenues_per_day WHERE distributor IS NOT NULL GROUP BY 1)
SELECT f.title, f.films, COALESCE(r.n, 0) AS revenue_rows, f.films * COALESCE(r.n, 0) AS fact_rows FROM f LEFT JOIN r ON r.title = f.title
