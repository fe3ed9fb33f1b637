-- warehouse_integrity_check: over the tables of _warehouse.sql.
, u AS (
  SELECT 'unique:dim_film' AS check_name, (SELECT count(*) FROM dim_film WHERE id IS NULL OR id IN (SELECT id FROM dim_film GROUP BY id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'unique:dim_genre', (SELECT count(*) FROM dim_genre WHERE id IS NULL OR id IN (SELECT id FROM dim_genre GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unique:dim_person', (SELECT count(*) FROM dim_person WHERE id IS NULL OR id IN (SELECT id FROM dim_person GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unique:dim_distributor', (SELECT count(*) FROM dim_distributor WHERE id IS NULL OR id IN (SELECT id FROM dim_distributor GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'orphan:film_genre.dim_film_id', (SELECT count(*) FROM film_genre WHERE dim_film_id NOT IN (SELECT id FROM dim_film WHERE id IS NOT NULL) OR dim_film_id IS NULL)
  UNION ALL SELECT 'orphan:film_genre.dim_genre_id', (SELECT count(*) FROM film_genre WHERE dim_genre_id NOT IN (SELECT id FROM dim_genre WHERE id IS NOT NULL) OR dim_genre_id IS NULL)
  UNION ALL SELECT 'orphan:dim_director.dim_film_id', (SELECT count(*) FROM dim_director WHERE dim_film_id NOT IN (SELECT id FROM dim_film WHERE id IS NOT NULL) OR dim_film_id IS NULL)
  UNION ALL SELECT 'orphan:dim_director.dim_person_id', (SELECT count(*) FROM dim_director WHERE dim_person_id NOT IN (SELECT id FROM dim_person WHERE id IS NOT NULL) OR dim_person_id IS NULL)
  UNION ALL SELECT 'orphan:dim_actor.dim_film_id', (SELECT count(*) FROM dim_actor WHERE dim_film_id NOT IN (SELECT id FROM dim_film WHERE id IS NOT NULL) OR dim_film_id IS NULL)
  UNION ALL SELECT 'orphan:dim_actor.dim_person_id', (SELECT count(*) FROM dim_actor WHERE dim_person_id NOT IN (SELECT id FROM dim_person WHERE id IS NOT NULL) OR dim_person_id IS NULL)
  UNION ALL SELECT 'orphan:dim_writer.dim_film_id', (SELECT count(*) FROM dim_writer WHERE dim_film_id NOT IN (SELECT id FROM dim_film WHERE id IS NOT NULL) OR dim_film_id IS NULL)
  UNION ALL SELECT 'orphan:dim_writer.dim_person_id', (SELECT count(*) FROM dim_writer WHERE dim_person_id NOT IN (SELECT id FROM dim_person WHERE id IS NOT NULL) OR dim_person_id IS NULL)
  UNION ALL SELECT 'orphan:fact_daily_revenue.dim_film_id', (SELECT count(*) FROM fact_daily_revenue WHERE dim_film_id NOT IN (SELECT id FROM dim_film WHERE id IS NOT NULL) OR dim_film_id IS NULL)
  UNION ALL SELECT 'orphan:fact_daily_revenue.dim_distributor_id', (SELECT count(*) FROM fact_daily_revenue WHERE dim_distributor_id NOT IN (SELECT id FROM dim_distributor WHERE id IS NOT NULL) OR dim_distributor_id IS NULL)
  UNION ALL SELECT 'orphan:fact_rating.dim_film_id', (SELECT count(*) FROM fact_rating WHERE dim_film_id NOT IN (SELECT id FROM dim_film WHERE id IS NOT NULL) OR dim_film_id IS NULL)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM u
