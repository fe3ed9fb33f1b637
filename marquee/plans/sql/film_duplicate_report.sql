-- film_duplicate_report: imdbIDs held by two or more film rows.
SELECT imdbID, count(*) AS rows, count(DISTINCT f) AS distinct_rows, count(DISTINCT Title) AS titles
FROM film f GROUP BY imdbID HAVING count(*) >= 2
