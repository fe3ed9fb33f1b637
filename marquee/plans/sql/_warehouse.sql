-- The warehouse tables over the raw tables film and revenues_per_day, as common table expressions.
WITH
f AS (
  SELECT *, sha256(concat_ws('|', CASE WHEN Title IS NULL THEN 'N' ELSE CAST(length(Title) AS VARCHAR) || ':' || Title END, CASE WHEN Year IS NULL THEN 'N' ELSE CAST(length(Year) AS VARCHAR) || ':' || Year END, CASE WHEN Rated IS NULL THEN 'N' ELSE CAST(length(Rated) AS VARCHAR) || ':' || Rated END, CASE WHEN Released IS NULL THEN 'N' ELSE CAST(length(Released) AS VARCHAR) || ':' || Released END, CASE WHEN Runtime IS NULL THEN 'N' ELSE CAST(length(Runtime) AS VARCHAR) || ':' || Runtime END, CASE WHEN Genre IS NULL THEN 'N' ELSE CAST(length(Genre) AS VARCHAR) || ':' || Genre END, CASE WHEN Director IS NULL THEN 'N' ELSE CAST(length(Director) AS VARCHAR) || ':' || Director END, CASE WHEN Writer IS NULL THEN 'N' ELSE CAST(length(Writer) AS VARCHAR) || ':' || Writer END, CASE WHEN Actors IS NULL THEN 'N' ELSE CAST(length(Actors) AS VARCHAR) || ':' || Actors END, CASE WHEN Plot IS NULL THEN 'N' ELSE CAST(length(Plot) AS VARCHAR) || ':' || Plot END, CASE WHEN Language IS NULL THEN 'N' ELSE CAST(length(Language) AS VARCHAR) || ':' || Language END, CASE WHEN Country IS NULL THEN 'N' ELSE CAST(length(Country) AS VARCHAR) || ':' || Country END, CASE WHEN Awards IS NULL THEN 'N' ELSE CAST(length(Awards) AS VARCHAR) || ':' || Awards END, CASE WHEN Poster IS NULL THEN 'N' ELSE CAST(length(Poster) AS VARCHAR) || ':' || Poster END, CASE WHEN Ratings IS NULL THEN 'N' ELSE '[' || array_to_string(list_transform(Ratings, lambda r: CASE WHEN r IS NULL THEN 'N' ELSE CASE WHEN r.Source IS NULL THEN 'N' ELSE CAST(length(r.Source) AS VARCHAR) || ':' || r.Source END || '|' || CASE WHEN r.Value IS NULL THEN 'N' ELSE CAST(length(r.Value) AS VARCHAR) || ':' || r.Value END END), ';') || ']' END, CASE WHEN Metascore IS NULL THEN 'N' ELSE CAST(length(Metascore) AS VARCHAR) || ':' || Metascore END, CASE WHEN imdbRating IS NULL THEN 'N' ELSE CAST(length(imdbRating) AS VARCHAR) || ':' || imdbRating END, CASE WHEN imdbVotes IS NULL THEN 'N' ELSE CAST(length(imdbVotes) AS VARCHAR) || ':' || imdbVotes END, CASE WHEN imdbID IS NULL THEN 'N' ELSE CAST(length(imdbID) AS VARCHAR) || ':' || imdbID END, CASE WHEN Type IS NULL THEN 'N' ELSE CAST(length(Type) AS VARCHAR) || ':' || Type END, CASE WHEN DVD IS NULL THEN 'N' ELSE CAST(length(DVD) AS VARCHAR) || ':' || DVD END, CASE WHEN BoxOffice IS NULL THEN 'N' ELSE CAST(length(BoxOffice) AS VARCHAR) || ':' || BoxOffice END, CASE WHEN Production IS NULL THEN 'N' ELSE CAST(length(Production) AS VARCHAR) || ':' || Production END, CASE WHEN Website IS NULL THEN 'N' ELSE CAST(length(Website) AS VARCHAR) || ':' || Website END, CASE WHEN Response IS NULL THEN 'N' ELSE CAST(length(Response) AS VARCHAR) || ':' || Response END, CASE WHEN totalSeasons IS NULL THEN 'N' ELSE CAST(length(totalSeasons) AS VARCHAR) || ':' || totalSeasons END)) AS _content FROM film
),
dim_film AS (
  SELECT substring(sha256('film|' || _content || '|' || CAST(row_number() OVER (PARTITION BY _content) AS VARCHAR)), 1, 32) AS id,
         Title AS title,
         CASE WHEN regexp_full_match(regexp_replace(Year, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Year, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(regexp_replace(replace(Runtime, 'min', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(Runtime, 'min', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS runtime,
         Type AS type, Plot AS plot, Language AS language, Country AS country,
         CASE WHEN regexp_full_match(regexp_replace(replace(replace(BoxOffice, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(BoxOffice, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS box_office
  FROM f
),
genre_items AS (SELECT Title AS title, unnest(list_transform(string_split(Genre, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS item FROM film),
director_items AS (SELECT Title AS title, unnest(list_transform(string_split(Director, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS item FROM film),
writer_items AS (SELECT Title AS title, unnest(list_transform(string_split(Writer, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS item FROM film),
actor_items AS (SELECT Title AS title, unnest(list_transform(string_split(Actors, ','), lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS item FROM film),
dim_genre AS (
  SELECT substring(sha256('genre|' || CASE WHEN genre IS NULL THEN 'N' ELSE CAST(length(genre) AS VARCHAR) || ':' || genre END), 1, 32) AS id, genre FROM (SELECT DISTINCT item AS genre FROM genre_items)
),
dim_person AS (
  SELECT substring(sha256('person|' || CASE WHEN name IS NULL THEN 'N' ELSE CAST(length(name) AS VARCHAR) || ':' || name END), 1, 32) AS id, name FROM (
    SELECT item AS name FROM director_items UNION SELECT item FROM writer_items UNION SELECT item FROM actor_items)
),
dim_distributor AS (
  SELECT substring(sha256('distributor|' || CASE WHEN distributor IS NULL THEN 'N' ELSE CAST(length(distributor) AS VARCHAR) || ':' || distributor END), 1, 32) AS id, distributor FROM (SELECT DISTINCT distributor FROM revenues_per_day)
),
film_genre AS (
  SELECT d.id AS dim_film_id, g.id AS dim_genre_id
  FROM genre_items t JOIN dim_genre g ON t.item = g.genre JOIN dim_film d ON t.title = d.title
),
dim_director AS (
  SELECT d.id AS dim_film_id, p.id AS dim_person_id
  FROM director_items t JOIN dim_person p ON t.item = p.name JOIN dim_film d ON t.title = d.title
),
dim_actor AS (
  SELECT d.id AS dim_film_id, p.id AS dim_person_id
  FROM actor_items t JOIN dim_person p ON t.item = p.name JOIN dim_film d ON t.title = d.title
),
dim_writer AS (
  SELECT d.id AS dim_film_id, p.id AS dim_person_id
  FROM writer_items t JOIN dim_person p ON t.item = p.name JOIN dim_film d ON t.title = d.title
),
fact_daily_revenue AS (
  SELECT v.date AS date, d.id AS dim_film_id, x.id AS dim_distributor_id, v.theaters AS theaters, v.revenue AS revenue
  FROM revenues_per_day v
  JOIN dim_distributor x ON v.distributor = x.distributor
  JOIN dim_film d ON regexp_replace(regexp_replace(v.title, '(?s)[0-9]{4}.*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = d.title
),
fact_rating AS (
  SELECT d.id AS dim_film_id, r.Source AS source, CASE WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?/10') THEN r.Value WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?%') THEN CAST(ROUND(CAST(regexp_extract(r.Value, '^([0-9.]+)%$', 1) AS DECIMAL(38,10)) * CAST(0.1 AS DECIMAL(2,1)), 1) AS VARCHAR) || '/10' WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?/100') THEN CAST(ROUND(CAST(regexp_extract(r.Value, '^([0-9.]+)/100$', 1) AS DECIMAL(38,10)) * CAST(0.1 AS DECIMAL(2,1)), 1) AS VARCHAR) || '/10' END AS value
  FROM (SELECT Title AS title, unnest(Ratings) AS r FROM film) u
  JOIN dim_film d ON u.title = d.title
)
