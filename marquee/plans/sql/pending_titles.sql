-- pending_titles: cleaned revenue titles NOT IN film.Title, with SQL's null-aware semantics.
SELECT DISTINCT regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title
FROM revenues_per_day
WHERE regexp_replace(regexp_replace(title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN (SELECT Title FROM film)
   OR (SELECT count(*) FROM film) = 0
