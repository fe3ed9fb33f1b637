-- distributor_monthly_share: reference definition over the raw tables.
WITH m AS (
  SELECT date_trunc('month', date)::DATE AS month, distributor, CAST(SUM(revenue) AS BIGINT) AS revenue
  FROM revenues_per_day WHERE distributor IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2
)
SELECT month, distributor, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) <> 0 THEN revenue / SUM(revenue) OVER (PARTITION BY month) END AS share
FROM m
