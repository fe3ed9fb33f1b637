-- film_column_profile: reference definition over the raw tables.
SELECT 'Title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Title IS NULL) AS nulls, count(*) FILTER (WHERE Title = 'N/A') AS na, count(*) FILTER (WHERE Title IS NOT NULL AND regexp_replace(Title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Title) AS distinct_values FROM film
UNION ALL SELECT 'Year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Year IS NULL) AS nulls, count(*) FILTER (WHERE Year = 'N/A') AS na, count(*) FILTER (WHERE Year IS NOT NULL AND regexp_replace(Year, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Year) AS distinct_values FROM film
UNION ALL SELECT 'Rated' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Rated IS NULL) AS nulls, count(*) FILTER (WHERE Rated = 'N/A') AS na, count(*) FILTER (WHERE Rated IS NOT NULL AND regexp_replace(Rated, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Rated) AS distinct_values FROM film
UNION ALL SELECT 'Released' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Released IS NULL) AS nulls, count(*) FILTER (WHERE Released = 'N/A') AS na, count(*) FILTER (WHERE Released IS NOT NULL AND regexp_replace(Released, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Released) AS distinct_values FROM film
UNION ALL SELECT 'Runtime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Runtime IS NULL) AS nulls, count(*) FILTER (WHERE Runtime = 'N/A') AS na, count(*) FILTER (WHERE Runtime IS NOT NULL AND regexp_replace(Runtime, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Runtime) AS distinct_values FROM film
UNION ALL SELECT 'Genre' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Genre IS NULL) AS nulls, count(*) FILTER (WHERE Genre = 'N/A') AS na, count(*) FILTER (WHERE Genre IS NOT NULL AND regexp_replace(Genre, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Genre) AS distinct_values FROM film
UNION ALL SELECT 'Director' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Director IS NULL) AS nulls, count(*) FILTER (WHERE Director = 'N/A') AS na, count(*) FILTER (WHERE Director IS NOT NULL AND regexp_replace(Director, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Director) AS distinct_values FROM film
UNION ALL SELECT 'Writer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Writer IS NULL) AS nulls, count(*) FILTER (WHERE Writer = 'N/A') AS na, count(*) FILTER (WHERE Writer IS NOT NULL AND regexp_replace(Writer, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Writer) AS distinct_values FROM film
UNION ALL SELECT 'Actors' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Actors IS NULL) AS nulls, count(*) FILTER (WHERE Actors = 'N/A') AS na, count(*) FILTER (WHERE Actors IS NOT NULL AND regexp_replace(Actors, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Actors) AS distinct_values FROM film
UNION ALL SELECT 'Plot' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Plot IS NULL) AS nulls, count(*) FILTER (WHERE Plot = 'N/A') AS na, count(*) FILTER (WHERE Plot IS NOT NULL AND regexp_replace(Plot, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Plot) AS distinct_values FROM film
UNION ALL SELECT 'Language' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Language IS NULL) AS nulls, count(*) FILTER (WHERE Language = 'N/A') AS na, count(*) FILTER (WHERE Language IS NOT NULL AND regexp_replace(Language, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Language) AS distinct_values FROM film
UNION ALL SELECT 'Country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Country IS NULL) AS nulls, count(*) FILTER (WHERE Country = 'N/A') AS na, count(*) FILTER (WHERE Country IS NOT NULL AND regexp_replace(Country, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Country) AS distinct_values FROM film
UNION ALL SELECT 'Awards' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Awards IS NULL) AS nulls, count(*) FILTER (WHERE Awards = 'N/A') AS na, count(*) FILTER (WHERE Awards IS NOT NULL AND regexp_replace(Awards, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Awards) AS distinct_values FROM film
UNION ALL SELECT 'Poster' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Poster IS NULL) AS nulls, count(*) FILTER (WHERE Poster = 'N/A') AS na, count(*) FILTER (WHERE Poster IS NOT NULL AND regexp_replace(Poster, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Poster) AS distinct_values FROM film
UNION ALL SELECT 'Metascore' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Metascore IS NULL) AS nulls, count(*) FILTER (WHERE Metascore = 'N/A') AS na, count(*) FILTER (WHERE Metascore IS NOT NULL AND regexp_replace(Metascore, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Metascore) AS distinct_values FROM film
UNION ALL SELECT 'imdbRating' AS column_name, count(*) AS rows, count(*) FILTER (WHERE imdbRating IS NULL) AS nulls, count(*) FILTER (WHERE imdbRating = 'N/A') AS na, count(*) FILTER (WHERE imdbRating IS NOT NULL AND regexp_replace(imdbRating, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT imdbRating) AS distinct_values FROM film
UNION ALL SELECT 'imdbVotes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE imdbVotes IS NULL) AS nulls, count(*) FILTER (WHERE imdbVotes = 'N/A') AS na, count(*) FILTER (WHERE imdbVotes IS NOT NULL AND regexp_replace(imdbVotes, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT imdbVotes) AS distinct_values FROM film
UNION ALL SELECT 'imdbID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE imdbID IS NULL) AS nulls, count(*) FILTER (WHERE imdbID = 'N/A') AS na, count(*) FILTER (WHERE imdbID IS NOT NULL AND regexp_replace(imdbID, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT imdbID) AS distinct_values FROM film
UNION ALL SELECT 'Type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Type IS NULL) AS nulls, count(*) FILTER (WHERE Type = 'N/A') AS na, count(*) FILTER (WHERE Type IS NOT NULL AND regexp_replace(Type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Type) AS distinct_values FROM film
UNION ALL SELECT 'DVD' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DVD IS NULL) AS nulls, count(*) FILTER (WHERE DVD = 'N/A') AS na, count(*) FILTER (WHERE DVD IS NOT NULL AND regexp_replace(DVD, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT DVD) AS distinct_values FROM film
UNION ALL SELECT 'BoxOffice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BoxOffice IS NULL) AS nulls, count(*) FILTER (WHERE BoxOffice = 'N/A') AS na, count(*) FILTER (WHERE BoxOffice IS NOT NULL AND regexp_replace(BoxOffice, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT BoxOffice) AS distinct_values FROM film
UNION ALL SELECT 'Production' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Production IS NULL) AS nulls, count(*) FILTER (WHERE Production = 'N/A') AS na, count(*) FILTER (WHERE Production IS NOT NULL AND regexp_replace(Production, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Production) AS distinct_values FROM film
UNION ALL SELECT 'Website' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Website IS NULL) AS nulls, count(*) FILTER (WHERE Website = 'N/A') AS na, count(*) FILTER (WHERE Website IS NOT NULL AND regexp_replace(Website, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Website) AS distinct_values FROM film
UNION ALL SELECT 'Response' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Response IS NULL) AS nulls, count(*) FILTER (WHERE Response = 'N/A') AS na, count(*) FILTER (WHERE Response IS NOT NULL AND regexp_replace(Response, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT Response) AS distinct_values FROM film
UNION ALL SELECT 'totalSeasons' AS column_name, count(*) AS rows, count(*) FILTER (WHERE totalSeasons IS NULL) AS nulls, count(*) FILTER (WHERE totalSeasons = 'N/A') AS na, count(*) FILTER (WHERE totalSeasons IS NOT NULL AND regexp_replace(totalSeasons, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank, count(DISTINCT totalSeasons) AS distinct_values FROM film
