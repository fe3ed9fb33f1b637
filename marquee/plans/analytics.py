"""Dashboards and analytic reports over the warehouse.

Revenue is reduced per film (and date part) before it is joined to lists of
countries, languages, genres or people, so joins handle one row per film
rather than one per daily figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from marquee.functions import clean_title, list_items, normalize_rating, parse_int, rating_score
from marquee.functions.unicode import casefold_spaces
from marquee.operators.spread import spread_join
from marquee.plans import views as V
from marquee.plans.warehouse import Warehouse


def _genres(wh: Warehouse) -> DataFrame:
    return wh.dim_genre.select(F.col("id").alias("dim_genre_id"), "genre")


# --------------------------------------------------------------------------
# Dashboards
# --------------------------------------------------------------------------

def country_language_revenue(wh: Warehouse) -> DataFrame:
    """Heat-map cells: per (country, language), the revenue of films listing both.

    Each film's revenue counts once per country item and language item;
    films sharing a title are kept apart.
    """
    films = wh.dim_film.select(
        F.col("id").alias("dim_film_id"),
        F.explode(list_items("country")).alias("country"),
    ).select("dim_film_id", "country")
    langs = wh.dim_film.select(F.col("id").alias("dim_film_id"), F.explode(list_items("language")).alias("language"))
    revenue = wh.film_revenue().select("dim_film_id", "revenue")
    cells = films.join(langs, "dim_film_id").join(revenue, "dim_film_id")
    return cells.groupBy("country", "language").agg(F.sum("revenue").alias("revenue"))


def country_language_rollup(wh: Warehouse) -> DataFrame:
    """Revenue by country, language and year with subtotals per level and a grand total."""
    countries = wh.dim_film.select(F.col("id").alias("dim_film_id"), F.explode(list_items("country")).alias("country"))
    langs = wh.dim_film.select(F.col("id").alias("dim_film_id"), F.explode(list_items("language")).alias("language"))
    yearly = wh.film_revenue("year").select("dim_film_id", F.col("year").cast("int").alias("year"), "revenue")
    cells = countries.join(langs, "dim_film_id").join(yearly, "dim_film_id")
    rolled = cells.rollup("country", "language", "year").agg(
        F.sum("revenue").alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country_language_year"))
        .when(F.col("_gid") == 1, F.lit("country_language"))
        .when(F.col("_gid") == 3, F.lit("country"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "country", "language", "year", "revenue")


def person_revenue_impact(wh: Warehouse) -> DataFrame:
    """Earnings and mean rating of every credit by role, person and title."""
    roles = [
        ("director", V.director_film_revenue_view(wh)),
        ("actor", V.actor_film_revenue_view(wh)),
        ("writer", V.writer_film_revenue_view(wh)),
    ]
    credits = None
    for role, df in roles:
        tagged = df.select(F.lit(role).alias("role"), "name", "title", "revenue")
        credits = tagged if credits is None else credits.unionByName(tagged)
    ratings = V.person_title_rating_view(wh)
    return credits.join(ratings, ["name", "title"], "left").select("role", "name", "title", "revenue", "avg_rating")


def revenue_tracker_by(wh: Warehouse, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Daily theaters and revenue by title, distributor, film type and year in [start, end].

    NULL bounds are open. With raw revenue available the rows are summed per
    (date, cleaned title, distributor) before films are joined; the date
    range filter reaches the Parquet scan either way.
    """
    def in_range(df: DataFrame) -> DataFrame:
        if start is not None:
            df = df.where(F.col("date") >= F.lit(start).cast("date"))
        if end is not None:
            df = df.where(F.col("date") <= F.lit(end).cast("date"))
        return df

    theaters = F.coalesce(parse_int("theaters"), F.lit(0))
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    films = wh.dim_film.select(F.col("id").alias("dim_film_id"), F.col("title").alias("_film_title"), "title", "type", "year")
    if wh.revenues is not None:
        rows = in_range(wh.revenues).where(F.col("distributor").isNotNull()).groupBy("date", "title", "distributor").agg(
            F.sum(theaters).alias("theaters"), F.sum(revenue).alias("revenue")
        ).select("date", "distributor", "theaters", "revenue", clean_title("title").alias("_clean_title"))
        joined = rows.join(films, F.col("_clean_title") == F.col("_film_title"))
    else:
        dist = wh.dim_distributor.select(F.col("id").alias("dim_distributor_id"), "distributor")
        rows = in_range(wh.fact_daily_revenue).select(
            "date", "dim_film_id", "dim_distributor_id", theaters.alias("theaters"), revenue.alias("revenue"))
        joined = rows.join(films, "dim_film_id").join(dist, "dim_distributor_id")
    return joined.groupBy("date", "title", "distributor", "type", "year").agg(
        F.sum("theaters").alias("theaters"), F.sum("revenue").alias("revenue")
    )


# --------------------------------------------------------------------------
# Genre reports
# --------------------------------------------------------------------------

def genre_revenue_by_year(wh: Warehouse) -> DataFrame:
    """Revenue per genre and calendar year, each genre credited with its films' whole revenue."""
    yearly = wh.film_revenue("year").select("dim_film_id", F.col("year").cast("int").alias("year"), "revenue")
    joined = wh.film_genre.join(yearly, "dim_film_id").join(_genres(wh), "dim_genre_id")
    return joined.groupBy("genre", "year").agg(F.sum("revenue").alias("revenue"))


PIVOT_YEARS = list(range(2019, 2026))


def revenue_pivot_genre_year(wh: Warehouse, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """One row per genre with its revenue in each year as columns y<year>."""
    by_year = genre_revenue_by_year(wh)
    wide = by_year.groupBy("genre").pivot("year", years).agg(F.first("revenue"))
    return wide.select("genre", *[F.col(str(y)).alias(f"y{y}") for y in years])


def approx_revenue_quantiles_by_genre(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of daily fact revenue per genre.

    ``percentile_approx`` keeps a mergeable sketch per genre, so partial
    results combine before the shuffle; its rank error is at most
    n / accuracy. The figures of a film are dealt out, as one film may hold a
    large share of them.
    """
    fact = wh.fact_daily_revenue.where(F.col("revenue").isNotNull()).select("dim_film_id", "revenue")
    listed = wh.film_genre.join(_genres(wh), "dim_genre_id").select(F.col("dim_film_id").alias("_film"), "genre")
    pairs = spread_join(fact, "dim_film_id", listed, "_film")
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "genre", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --------------------------------------------------------------------------
# Revenue rows
# --------------------------------------------------------------------------

def distributor_monthly_share(revenues: DataFrame) -> DataFrame:
    """Each distributor's share of the month's reported revenue (raw rows, repeats included)."""
    rows = revenues.where(F.col("distributor").isNotNull() & F.col("revenue").isNotNull())
    monthly = rows.groupBy(F.trunc("date", "month").alias("month"), "distributor").agg(F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.select(
        "month", "distributor", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def approx_distinct_titles_per_day(revenues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct cleaned titles per reported day (HyperLogLog++).

    Titles are cleaned once per day and distinct spelling.
    """
    rows = revenues.select("date", "title").distinct().select("date", clean_title("title").alias("_clean_title"))
    return rows.groupBy("date").agg(F.approx_count_distinct("_clean_title", rsd).cast("long").alias("titles_approx"))


def heavy_hitter_titles(revenues: DataFrame, share: float = 0.01) -> DataFrame:
    """Cleaned titles holding at least ``share`` of all revenue rows, with their row counts.

    Counts per title are combined map-side before the shuffle, so even a title
    holding a large part of the table costs one partial count per task; the
    counts are exact, well within any approximation bound.
    """
    per_spelling = revenues.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    counts = per_spelling.groupBy(clean_title("title").alias("title")).agg(F.sum("n").alias("rows_approx"))
    total = revenues.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("title").isNotNull() & (F.col("rows_approx") >= total * F.lit(share)))


# --------------------------------------------------------------------------
# Daily series per title
# --------------------------------------------------------------------------

def top_titles_per_month(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k highest-earning titles of each month, ties by title; undated figures belong to no month."""
    monthly = wh.title_daily().where(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month"), "title").agg(
        F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("title"))
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "title", "revenue")


def title_running_revenue(wh: Warehouse) -> DataFrame:
    """Cumulative revenue of each title up to each reported day.

    Rows without a date neither count toward dated rows nor get a total.
    """
    w = Window.partitionBy("title").orderBy(F.asc_nulls_last("date")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    daily = wh.title_daily()
    running = F.when(F.col("date").isNotNull(), F.sum("revenue").over(w))
    return daily.select("title", "date", "revenue", running.alias("cumulative_revenue"))


def opening_weekend_revenue(wh: Warehouse) -> DataFrame:
    """Each title's first reported day and its revenue over its first three calendar days."""
    daily = wh.title_daily()
    first = daily.groupBy("title").agg(F.min("date").alias("opening_date"))
    window = daily.join(first, "title").where(F.col("date") <= F.date_add("opening_date", 2))
    return window.groupBy("title", "opening_date").agg(F.sum("revenue").alias("opening_revenue"))


def revenue_day_over_day(wh: Warehouse) -> DataFrame:
    """Each title's daily revenue against its previous reported day.

    A row without a date has no previous day and is nobody's previous day.
    """
    w = Window.partitionBy("title").orderBy(F.asc_nulls_last("date"))
    daily = wh.title_daily()
    dated = F.col("date").isNotNull()
    prev = daily.select(
        "title", "date", "revenue",
        F.when(dated, F.lag("date").over(w)).alias("prev_date"),
        F.when(dated, F.lag("revenue").over(w)).alias("prev_revenue"),
    )
    return prev.withColumn("change", F.col("revenue") - F.col("prev_revenue"))


def revenue_gap_fill(wh: Warehouse) -> DataFrame:
    """Daily series per title from first to last report, missing days filled with zeros.

    Each report brings the days up to the next one, so the series is built and dealt out once.
    """
    daily = wh.title_daily().where(F.col("date").isNotNull())
    following = F.lead("date").over(Window.partitionBy("title").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    days = daily.withColumn("_until", until).select(
        "title", "theaters", "revenue", F.posexplode(F.sequence("date", "_until")).alias("_place", "date"))
    filled = F.col("_place") > 0
    return days.select(
        "title", "date",
        F.when(filled, 0).otherwise(F.col("theaters")).cast("long").alias("theaters"),
        F.when(filled, 0).otherwise(F.col("revenue")).cast("long").alias("revenue"),
        filled.alias("filled"),
    )


# --------------------------------------------------------------------------
# Weekday pattern and distributor portfolios
# --------------------------------------------------------------------------

def weekday_revenue_share(wh: Warehouse) -> DataFrame:
    """Each title's tracker revenue per ISO weekday (1 = Monday) and its share of the title's total.

    Undated rows are left out; the share is NULL when the title's total is 0.
    """
    daily = wh.title_daily().where(F.col("date").isNotNull())
    per_day = daily.groupBy("title", ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday")).agg(
        F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("title"))
    return per_day.select(
        "title", "weekday", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def distributor_portfolio(revenues: DataFrame) -> DataFrame:
    """Per distributor, spelling variants merged: variants, titles, days, rows and revenue.

    Names are merged by case folding and whitespace folding. titles counts distinct cleaned titles, days
    distinct dates; revenue skips NULLs.
    """
    # Distinct counts repeat every row they see, so rows are first reduced to what is counted.
    rows = revenues.where(F.col("distributor").isNotNull()).groupBy("distributor", "title", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    names = rows.select("distributor").distinct().withColumn("name", casefold_spaces("distributor"))
    tagged = rows.withColumn("_clean_title", clean_title("title")).join(names, "distributor")
    return tagged.groupBy("name").agg(
        F.countDistinct("distributor").alias("variants"),
        F.countDistinct("_clean_title").alias("titles"),
        F.countDistinct("date").alias("days"),
        F.sum("n").alias("rows"),
        F.sum("revenue").alias("revenue"),
    )


def rating_source_agreement(film: DataFrame) -> DataFrame:
    """Per imdbID, how far its readable ratings disagree on the common x/10 scale.

    Over every Ratings element of every film row with that imdbID (repeats
    counted), the elements whose value the common scale reads: their number,
    distinct sources, lowest and highest score and the spread between them.
    Only imdbIDs with at least two readable ratings are listed.
    """
    scored = film.where(F.col("imdbID").isNotNull()).select("imdbID", F.inline("Ratings")).select(
        "imdbID", F.col("Source").alias("source"), rating_score(normalize_rating("Value")).alias("score"))
    readable = scored.where(F.col("score").isNotNull())
    per_film = readable.groupBy("imdbID").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("source").alias("sources"),
        F.min("score").alias("_lo"),
        F.max("score").alias("_hi"),
    )
    return per_film.where(F.col("ratings") >= 2).select(
        "imdbID", "ratings", "sources",
        F.col("_lo").cast("double").alias("min_score"),
        F.col("_hi").cast("double").alias("max_score"),
        (F.col("_hi") - F.col("_lo")).cast("double").alias("spread"),
    )
