-- landing_backlog: landed rows by what promotion would do with them.
SELECT CASE WHEN t.Title IS NULL THEN 'no_title'
            WHEN EXISTS (SELECT 1 FROM film f WHERE f.imdbID IS NOT DISTINCT FROM t.imdbID AND f.Title IS NOT DISTINCT FROM t.Title) THEN 'already_in_film'
            ELSE 'promotable' END AS outcome,
       count(*) AS rows
FROM film_temp t GROUP BY 1
