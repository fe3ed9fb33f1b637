"""Star-schema builders: four dimensions, four bridges and two facts.

Films are linked to their genres, people, ratings and revenue by **title**,
which is not unique: when k film rows share a title, every one of the k film
keys receives the genres, credits and ratings of all k rows and every revenue
row reported under that title. Bridges and facts are not deduplicated.

Keys are deterministic (see :mod:`marquee.functions.keys`). Because a genre,
person or distributor key is a function of its name, bridges and facts
compute those keys directly instead of joining the dimension; only the film
key needs a join, on title.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from marquee.functions import (
    box_office_amount,
    clean_title,
    list_items,
    normalize_rating,
    parse_int,
    runtime_minutes,
    surrogate_key,
    year_number,
)
from marquee.operators.copies import expand_copies
from marquee.operators.spread import spread_join
from marquee.schemas import FILM_COLUMNS

# Natural keys of the name-keyed dimensions.
GENRE, PERSON, DISTRIBUTOR, FILM = "genre", "person", "distributor", "film"


def _part_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'N' ELSE concat(CAST(length({c}) AS STRING), ':', {c}) END"


def _ratings_part_sql(c: str) -> str:
    element = f"CASE WHEN r IS NULL THEN 'N' ELSE concat({_part_sql('r.Source')}, '|', {_part_sql('r.Value')}) END"
    return f"CASE WHEN {c} IS NULL THEN 'N' ELSE concat('[', array_join(transform({c}, r -> {element}), ';'), ']') END"


# Each column is written as <length>:<text> (or N for NULL) and the ratings as
# a bracketed list of such pairs, so distinct rows never share a content text.
FILM_CONTENT_SQL = "sha2(concat_ws('|', " + ", ".join(
    _ratings_part_sql(f"`{c}`") if c == "Ratings" else _part_sql(f"`{c}`") for c in FILM_COLUMNS
) + "), 256)"


def film_content_hash(film: DataFrame) -> Column:
    """SHA-256 (hex) of a film row's full content, all 26 columns in order.

    Given as one SQL expression: it is built once instead of through some
    hundred Python calls per use.
    """
    return F.expr(FILM_CONTENT_SQL)


def genre_key(c) -> Column:
    return surrogate_key(GENRE, c)


def person_key(c) -> Column:
    return surrogate_key(PERSON, c)


def distributor_key(c) -> Column:
    return surrogate_key(DISTRIBUTOR, c)


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def dim_film(film: DataFrame) -> DataFrame:
    """One keyed row per raw film row, repeated rows included.

    Identical copies are counted with a partial aggregation and expanded back
    with copy numbers 1..k, so each copy gets its own stable key
    ``sha256('film|' + content hash + '|' + copy)`` and a hot group of copies
    never lands in a single task.
    """
    attrs = ["Title", "Year", "Runtime", "Type", "Plot", "Language", "Country", "BoxOffice"]
    counted = film.select(film_content_hash(film).alias("_content"), *attrs).groupBy("_content", *attrs).count()
    rows = expand_copies(counted, "count", "_copy")
    film_id = F.substring(
        F.sha2(F.concat(F.lit("film|"), F.col("_content"), F.lit("|"), F.col("_copy").cast("string")), 256), 1, 32
    )
    return rows.select(
        film_id.alias("id"),
        F.col("Title").alias("title"),
        year_number("Year").alias("year"),
        runtime_minutes("Runtime").alias("runtime"),
        F.col("Type").alias("type"),
        F.col("Plot").alias("plot"),
        F.col("Language").alias("language"),
        F.col("Country").alias("country"),
        box_office_amount("BoxOffice").alias("box_office"),
    )


def dim_genre(film: DataFrame) -> DataFrame:
    """Distinct stripped genre items over all film rows, keyed."""
    genres = film.select(F.explode(list_items("Genre")).alias("genre")).distinct()
    return genres.select(genre_key("genre").alias("id"), "genre")


def credited_names(film: DataFrame) -> Column:
    """All Director, Writer and Actors items of a film row, in one array."""
    empty = F.array().cast("array<string>")
    return F.concat(
        F.coalesce(list_items("Director"), empty),
        F.coalesce(list_items("Writer"), empty),
        F.coalesce(list_items("Actors"), empty),
    )


def dim_person(film: DataFrame) -> DataFrame:
    """Distinct names credited as director, writer or actor, keyed once across roles."""
    names = film.select(F.explode(credited_names(film)).alias("name")).distinct()
    return names.select(person_key("name").alias("id"), "name")


def dim_distributor(revenues: DataFrame) -> DataFrame:
    """Distinct distributor texts, untrimmed; NULL is one member."""
    d = revenues.select("distributor").distinct()
    return d.select(distributor_key("distributor").alias("id"), "distributor")


# --------------------------------------------------------------------------
# Bridges
# --------------------------------------------------------------------------

def _film_ids(dim_film_df: DataFrame) -> DataFrame:
    return dim_film_df.select(F.col("id").alias("dim_film_id"), F.col("title").alias("_film_title"))


def _bridge(film: DataFrame, dim_film_df: DataFrame, list_col: str, key: Callable[[Column], Column], out: str) -> DataFrame:
    items = film.select(F.col("Title").alias("_title"), F.explode(list_items(list_col)).alias("_item"))
    joined = items.join(_film_ids(dim_film_df), F.col("_title") == F.col("_film_title"), "inner")
    return joined.select("dim_film_id", key(F.col("_item")).alias(out))


def film_genre(film: DataFrame, dim_film_df: DataFrame) -> DataFrame:
    """(film key, genre key) for every genre item of every row with the film's title."""
    return _bridge(film, dim_film_df, "Genre", genre_key, "dim_genre_id")


def dim_director(film: DataFrame, dim_film_df: DataFrame) -> DataFrame:
    """(film key, person key) for every Director item of every row with the film's title."""
    return _bridge(film, dim_film_df, "Director", person_key, "dim_person_id")


def dim_actor(film: DataFrame, dim_film_df: DataFrame) -> DataFrame:
    """(film key, person key) for every Actors item of every row with the film's title."""
    return _bridge(film, dim_film_df, "Actors", person_key, "dim_person_id")


def dim_writer(film: DataFrame, dim_film_df: DataFrame) -> DataFrame:
    """(film key, person key) for every Writer item of every row with the film's title."""
    return _bridge(film, dim_film_df, "Writer", person_key, "dim_person_id")


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------

def matched_revenues(revenues: DataFrame, known_title: Column | None = None) -> DataFrame:
    """Revenue rows that can reach the fact (distributor set, title present), with the title to match.

    That is the cleaned title, or ``known_title`` where it is given and not NULL.
    """
    rows = revenues.where(F.col("distributor").isNotNull() & F.col("title").isNotNull())
    cleaned = clean_title("title")
    return rows.withColumn("_clean_title", cleaned if known_title is None else F.coalesce(known_title, cleaned))


def with_clean_title(rows: DataFrame) -> DataFrame:
    """Add ``_clean_title``, computed once for each of ``rows``.

    It comes from a one-element generator, so later conditions and joins on it
    stay above an earlier grouping by title. Otherwise the optimizer moves them
    below it, where they clean the title of every single daily figure.
    """
    return rows.select("*", F.explode(F.array(clean_title("title"))).alias("_clean_title"))


def fact_daily_revenue(revenues: DataFrame, dim_film_df: DataFrame, known_title: Column | None = None, *more: Column,
                       arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each revenue row with a distributor, once per film whose title equals its cleaned title.

    ``known_title`` names the film title of rows whose own title is an alias;
    ``more`` are further columns to keep. ``arrange`` may deal out and sort the
    rows; distributor keys, long texts that hardly compress, are computed after it.
    """
    joined = spread_join(matched_revenues(revenues, known_title), "_clean_title", _film_ids(dim_film_df), "_film_title")
    if arrange is not None:
        joined = arrange(joined)
    return joined.select("date", "dim_film_id", distributor_key("distributor").alias("dim_distributor_id"), "theaters", "revenue", *more)


def fact_rating(film: DataFrame, dim_film_df: DataFrame) -> DataFrame:
    """One row per rating element per film with that title, value on the x/10 scale."""
    ratings = film.select(F.col("Title").alias("_title"), F.inline("Ratings"))
    joined = ratings.join(_film_ids(dim_film_df), F.col("_title") == F.col("_film_title"), "inner")
    return joined.select(
        "dim_film_id", F.col("Source").alias("source"), normalize_rating("Value").alias("value")
    )


# --------------------------------------------------------------------------
# The warehouse as one object
# --------------------------------------------------------------------------

TABLES = [
    "dim_film", "dim_genre", "dim_person", "dim_distributor",
    "film_genre", "dim_director", "dim_actor", "dim_writer",
    "fact_daily_revenue", "fact_rating",
]

# Date-derived grouping columns understood by Warehouse.film_revenue().
DATE_PARTS: dict[str, Callable[[Column], Column]] = {
    "date": lambda d: d,
    "year": lambda d: F.year(d),
    "month": lambda d: F.trunc(d, "month"),
}


class Warehouse:
    """The ten warehouse tables, lazy plans or saved tables alike.

    Tables are given as DataFrames, or as functions of no arguments that
    build them; a function is called the first time its table is used, so a
    report that needs two tables does not construct all ten plans.

    ``revenues`` and ``film`` optionally hold the raw tables the warehouse
    was built from. When present, per-film revenue measures are computed by
    summing the raw rows per title *before* joining films (one pass with
    map-side combine) instead of expanding and then summing the fact, and the
    number of films sharing a title is counted on the raw film rows.
    """

    def __init__(self, revenues: DataFrame | None = None, film: DataFrame | None = None, **tables):
        unknown = set(tables) - set(TABLES)
        missing = set(TABLES) - set(tables)
        if unknown or missing:
            raise ValueError(f"warehouse tables: unknown {sorted(unknown)}, missing {sorted(missing)}")
        self._tables = dict(tables)
        self.revenues = revenues
        self.film = film

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables", {})
        if name not in tables:
            raise AttributeError(name)
        value = tables[name]
        if not isinstance(value, DataFrame):
            value = tables[name] = value()
        return value

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def credits(self) -> DataFrame:
        """All role bridges stacked, with the role as a column; repeats kept."""
        return (
            self.dim_director.withColumn("role", F.lit("director"))
            .unionByName(self.dim_actor.withColumn("role", F.lit("actor")))
            .unionByName(self.dim_writer.withColumn("role", F.lit("writer")))
        )

    def film_revenue(self, *by: str) -> DataFrame:
        """Revenue measures per film key (and optional date parts in ``by``).

        Columns: dim_film_id, *by, revenue (NULL when every value is NULL),
        fact_rows, theaters_total and theaters_max (theaters parsed as
        integers, NULL or unreadable counted as 0).
        """
        theaters = F.coalesce(parse_int("theaters"), F.lit(0))
        measures = [
            F.sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum(theaters).alias("theaters_total"),
            F.max(theaters).alias("theaters_max"),
        ]
        parts = [DATE_PARTS[b](F.col("date")).alias(b) for b in by]
        if self.revenues is None:
            return self.fact_daily_revenue.groupBy(F.col("dim_film_id"), *parts).agg(*measures)
        # Sum per raw title first: the title regex then runs once per distinct
        # spelling instead of once per daily figure.
        by_spelling = (
            self.revenues.where(F.col("distributor").isNotNull())
            .groupBy(F.col("title"), *parts).agg(*measures)
        )
        per_title = with_clean_title(by_spelling).groupBy("_clean_title", *by).agg(
            F.sum("revenue").alias("revenue"),
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("theaters_total").alias("theaters_total"),
            F.max("theaters_max").alias("theaters_max"),
        )
        films = _film_ids(self.dim_film)
        joined = per_title.join(films, F.col("_clean_title") == F.col("_film_title"), "inner")
        return joined.select("dim_film_id", *by, "revenue", "fact_rows", "theaters_total", "theaters_max")

    def title_daily(self) -> DataFrame:
        """Per (date, film title): theaters and revenue summed over fact rows, NULL as 0."""
        theaters = F.coalesce(parse_int("theaters"), F.lit(0))
        revenue = F.coalesce(F.col("revenue"), F.lit(0))
        if self.revenues is None:
            films = self.dim_film.select(F.col("id").alias("dim_film_id"), "title")
            return (
                self.fact_daily_revenue.join(films, "dim_film_id")
                .groupBy("date", "title")
                .agg(F.sum(theaters).alias("theaters"), F.sum(revenue).alias("revenue"))
            )
        # Every film row sharing a title receives the same revenue rows, so the
        # per-title sums are the raw sums times the number of such films.
        # They are summed per raw title first, so that only distinct titles are cleaned.
        by_spelling = self.revenues.where(F.col("distributor").isNotNull()).groupBy("date", "title").agg(
            F.sum(theaters).alias("_theaters"), F.sum(revenue).alias("_revenue"))
        per_title = with_clean_title(by_spelling).groupBy("date", "_clean_title").agg(
            F.sum("_theaters").alias("_theaters"), F.sum("_revenue").alias("_revenue"))
        films = self.dim_film if self.film is None else self.film.select(F.col("Title").alias("title"))
        copies = films.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_films"))
        joined = per_title.join(copies, F.col("_clean_title") == F.col("title"), "inner")
        return joined.select(
            "date",
            "title",
            (F.col("_theaters") * F.col("_films")).alias("theaters"),
            (F.col("_revenue") * F.col("_films")).alias("revenue"),
        )


def build_warehouse(film: DataFrame, revenues: DataFrame) -> Warehouse:
    """All ten tables as plans over the raw film and revenue tables."""
    def films() -> DataFrame:
        return wh.dim_film

    wh = Warehouse(
        dim_film=lambda: dim_film(film),
        dim_genre=lambda: dim_genre(film),
        dim_person=lambda: dim_person(film),
        dim_distributor=lambda: dim_distributor(revenues),
        film_genre=lambda: film_genre(film, films()),
        dim_director=lambda: dim_director(film, films()),
        dim_actor=lambda: dim_actor(film, films()),
        dim_writer=lambda: dim_writer(film, films()),
        fact_daily_revenue=lambda: fact_daily_revenue(revenues, films()),
        fact_rating=lambda: fact_rating(film, films()),
        revenues=revenues,
        film=film,
    )
    return wh
