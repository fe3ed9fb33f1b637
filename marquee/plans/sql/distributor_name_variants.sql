-- distributor_name_variants: reference definition over the raw tables.
WITH t AS (
  SELECT distributor, count(*) AS rows,
         regexp_replace(regexp_replace(lower(distributor), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS normalized
  FROM revenues_per_day WHERE distributor IS NOT NULL GROUP BY distributor
),
v AS (SELECT normalized, count(*) AS variants FROM t GROUP BY 1)
SELECT t.distributor, t.normalized, t.rows, v.variants FROM t JOIN v ON t.normalized = v.normalized WHERE v.variants > 1
