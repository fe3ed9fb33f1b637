-- revenue_pivot_genre_year: over the tables of _warehouse.sql.
, gy AS (
SELECT g.genre AS genre, CAST(year(x.date) AS INTEGER) AS year, CAST(SUM(x.revenue) AS BIGINT) AS revenue
FROM film_genre fg JOIN dim_genre g ON fg.dim_genre_id = g.id JOIN fact_daily_revenue x ON x.dim_film_id = fg.dim_film_id
GROUP BY 1, 2)
SELECT genre, max(CASE WHEN year = 2019 THEN revenue END) AS y2019, max(CASE WHEN year = 2020 THEN revenue END) AS y2020, max(CASE WHEN year = 2021 THEN revenue END) AS y2021, max(CASE WHEN year = 2022 THEN revenue END) AS y2022, max(CASE WHEN year = 2023 THEN revenue END) AS y2023, max(CASE WHEN year = 2024 THEN revenue END) AS y2024, max(CASE WHEN year = 2025 THEN revenue END) AS y2025 FROM gy GROUP BY genre
