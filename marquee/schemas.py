"""Schemas of the raw tables.

All raw columns are nullable. Film documents keep the casing of the metadata
service's JSON keys because JSON keys are matched case-sensitively.
"""

from pyspark.sql import types as T

# The 26 keys of a film metadata document, in document order.
FILM_COLUMNS = [
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "Awards", "Poster", "Ratings",
    "Metascore", "imdbRating", "imdbVotes", "imdbID", "Type", "DVD", "BoxOffice",
    "Production", "Website", "Response", "totalSeasons",
]

RATING_TYPE = T.StructType([
    T.StructField("Source", T.StringType()),
    T.StructField("Value", T.StringType()),
])

FILM_SCHEMA = T.StructType([
    T.StructField(c, T.ArrayType(RATING_TYPE) if c == "Ratings" else T.StringType())
    for c in FILM_COLUMNS
])

FILM_TEXT_COLUMNS = [c for c in FILM_COLUMNS if c != "Ratings"]

REVENUE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("theaters", T.StringType()),
    T.StructField("distributor", T.StringType()),
])
REVENUE_COLUMNS = [f.name for f in REVENUE_SCHEMA.fields]

REVENUE_CSV_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_title", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

RAW_SCHEMAS = {
    "film": FILM_SCHEMA,
    "film_temp": FILM_SCHEMA,
    "revenues_per_day": REVENUE_SCHEMA,
    "revenue_csv": REVENUE_CSV_SCHEMA,
    "lookup_responses": LOOKUP_SCHEMA,
}
