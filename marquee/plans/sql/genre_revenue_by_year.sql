-- genre_revenue_by_year: over the tables of _warehouse.sql.
SELECT g.genre AS genre, CAST(year(x.date) AS INTEGER) AS year, CAST(SUM(x.revenue) AS BIGINT) AS revenue
FROM film_genre fg JOIN dim_genre g ON fg.dim_genre_id = g.id JOIN fact_daily_revenue x ON x.dim_film_id = fg.dim_film_id
GROUP BY 1, 2
