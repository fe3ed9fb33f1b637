-- genre_pair_cooccurrence: reference definition over the raw tables.
WITH rows AS (SELECT row_number() OVER () AS rid, list_distinct(list_transform(string_split(Genre, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS g FROM film),
items AS (SELECT rid, unnest(g) AS genre FROM rows),
tot AS (SELECT count(DISTINCT rid) AS F FROM items),
single AS (SELECT genre, count(DISTINCT rid) AS f FROM items GROUP BY 1),
pairs AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.rid) AS films FROM items a JOIN items b ON a.rid = b.rid AND a.genre < b.genre GROUP BY 1, 2)
SELECT p.genre_a, p.genre_b, p.films, CAST(p.films AS DOUBLE) * (SELECT F FROM tot) / (CAST(sa.f AS DOUBLE) * sb.f) AS lift
FROM pairs p JOIN single sa ON sa.genre = p.genre_a JOIN single sb ON sb.genre = p.genre_b
