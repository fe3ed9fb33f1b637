-- person_collaboration_pairs: over the tables of _warehouse.sql.
, film_rev AS (
  SELECT dim_film_id, SUM(revenue) AS revenue FROM fact_daily_revenue GROUP BY 1
)
, dr AS (SELECT DISTINCT b.dim_film_id, p.name AS director FROM dim_director b JOIN dim_person p ON p.id = b.dim_person_id),
ac AS (SELECT DISTINCT b.dim_film_id, p.name AS actor FROM dim_actor b JOIN dim_person p ON p.id = b.dim_person_id)
SELECT dr.director, ac.actor, count(*) AS films, CAST(SUM(r.revenue) AS BIGINT) AS revenue
FROM dr JOIN ac ON dr.dim_film_id = ac.dim_film_id LEFT JOIN film_rev r ON r.dim_film_id = dr.dim_film_id
GROUP BY 1, 2
