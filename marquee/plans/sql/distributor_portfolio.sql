-- distributor_portfolio: reference definition over the raw table revenues_per_day.
SELECT regexp_replace(regexp_replace(lower(distributor), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
       count(DISTINCT distributor) AS variants,
       count(DISTINCT regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS titles,
       count(DISTINCT date) AS days,
       count(*) AS rows,
       CAST(SUM(revenue) AS BIGINT) AS revenue
FROM revenues_per_day WHERE distributor IS NOT NULL GROUP BY 1
