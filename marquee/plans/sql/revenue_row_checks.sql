-- revenue_row_checks: reference definition over the raw tables.
WITH v AS (
  SELECT *, count(*) OVER (PARTITION BY id, date, title, revenue, theaters, distributor) AS copies,
         row_number() OVER (PARTITION BY id, date, title, revenue, theaters, distributor) AS nth
  FROM revenues_per_day
),
c AS (SELECT id FROM (SELECT DISTINCT id, date, title, revenue, theaters, distributor FROM revenues_per_day) GROUP BY id HAVING count(*) > 1)
SELECT 'null_title' AS issue, count(*) FILTER (WHERE title IS NULL) AS rows FROM v
UNION ALL SELECT 'null_revenue', count(*) FILTER (WHERE revenue IS NULL) FROM v
UNION ALL SELECT 'negative_revenue', count(*) FILTER (WHERE revenue < 0) FROM v
UNION ALL SELECT 'null_theaters', count(*) FILTER (WHERE theaters IS NULL) FROM v
UNION ALL SELECT 'bad_theaters', count(*) FILTER (WHERE theaters IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(theaters, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(theaters, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END) IS NULL) FROM v
UNION ALL SELECT 'null_distributor', count(*) FILTER (WHERE distributor IS NULL) FROM v
UNION ALL SELECT 'untrimmed_distributor', count(*) FILTER (WHERE regexp_replace(distributor, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> distributor) FROM v
UNION ALL SELECT 'repeated_row', count(*) FILTER (WHERE nth > 1) FROM v
UNION ALL SELECT 'conflicting_id', count(*) FILTER (WHERE id IN (SELECT id FROM c) OR (id IS NULL AND EXISTS (SELECT 1 FROM c WHERE c.id IS NULL))) FROM v
