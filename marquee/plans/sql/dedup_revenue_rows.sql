-- dedup_revenue_rows: reference definition over the raw tables.
WITH d AS (
  SELECT id, date, title, revenue, theaters, distributor, count(*) AS copies FROM revenues_per_day GROUP BY ALL
)
SELECT d.*, (SELECT count(*) FROM d d2 WHERE d2.id IS NOT DISTINCT FROM d.id) > 1 AS conflicting FROM d
