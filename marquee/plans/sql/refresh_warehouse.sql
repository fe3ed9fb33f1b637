-- refresh_warehouse: over the tables of _warehouse.sql.
SELECT 'dim_film' AS table_name, count(*) AS rows FROM dim_film
UNION ALL SELECT 'dim_genre', count(*) FROM dim_genre
UNION ALL SELECT 'dim_person', count(*) FROM dim_person
UNION ALL SELECT 'dim_distributor', count(*) FROM dim_distributor
UNION ALL SELECT 'film_genre', count(*) FROM film_genre
UNION ALL SELECT 'dim_director', count(*) FROM dim_director
UNION ALL SELECT 'dim_actor', count(*) FROM dim_actor
UNION ALL SELECT 'dim_writer', count(*) FROM dim_writer
UNION ALL SELECT 'fact_daily_revenue', count(*) FROM fact_daily_revenue
UNION ALL SELECT 'fact_rating', count(*) FROM fact_rating
