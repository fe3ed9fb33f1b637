-- rating_source_agreement: reference definition over the raw table film.
WITH e AS (SELECT imdbID, unnest(Ratings) AS r FROM film WHERE imdbID IS NOT NULL),
s AS (SELECT imdbID, r.Source AS source, TRY_CAST(split_part(CASE WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?/10') THEN r.Value WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?%') THEN CAST(ROUND(CAST(regexp_extract(r.Value, '^([0-9.]+)%$', 1) AS DECIMAL(38,10)) * CAST(0.1 AS DECIMAL(2,1)), 1) AS VARCHAR) || '/10' WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?/100') THEN CAST(ROUND(CAST(regexp_extract(r.Value, '^([0-9.]+)/100$', 1) AS DECIMAL(38,10)) * CAST(0.1 AS DECIMAL(2,1)), 1) AS VARCHAR) || '/10' END, '/', 1) AS DECIMAL(20,9)) AS score FROM e)
SELECT imdbID, count(*) AS ratings, count(DISTINCT source) AS sources,
       CAST(min(score) AS DOUBLE) AS min_score, CAST(max(score) AS DOUBLE) AS max_score,
       CAST(max(score) - min(score) AS DOUBLE) AS spread
FROM s WHERE score IS NOT NULL GROUP BY imdbID HAVING count(*) >= 2
