-- box_office_vs_daily_revenue: over the tables of _warehouse.sql.
, film_rev AS (
  SELECT dim_film_id, SUM(revenue) AS revenue FROM fact_daily_revenue GROUP BY 1
)
SELECT d.title, d.box_office, CAST(r.revenue AS BIGINT) AS daily_revenue,
       CASE WHEN d.box_office <> 0 AND r.revenue IS NOT NULL THEN CAST(r.revenue AS DOUBLE) / d.box_office END AS ratio
FROM dim_film d JOIN film_rev r ON r.dim_film_id = d.id WHERE d.box_office IS NOT NULL
