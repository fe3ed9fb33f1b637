"""Giving revenue to films where titles alone are not enough.

Films share titles, and reporters spell titles in their own ways. The daily
revenue fact therefore multiplies the revenue of shared titles and drops that of
unknown spellings. The jobs here pick one film per revenue row, and map alias
spellings to film titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.functions import clean_title, release_date
from marquee.functions.unicode import nfkc_casefold_spaces, title_forms
from marquee.operators.spread import spread_join
from marquee.plans.warehouse import dim_film, fact_daily_revenue, matched_revenues


def film_periods(film: DataFrame) -> DataFrame:
    """Per title, the film that its revenue belongs to in each period: ``title, imdb_id, release, since, until``.

    A film's period starts at its release and ends before the next release under
    the same title. The first one also covers all earlier and unknown dates
    (``since`` is NULL), the last one has no end. Films without a release have a
    period only if no film of the title has one. Of films released on one day
    the smallest imdbID counts.
    """
    films = film.where(F.col("Title").isNotNull()).groupBy("imdbID", F.col("Title").alias("title")).agg(
        F.min(release_date("Released")).alias("release"))
    per_day = films.groupBy("title", "release").agg(F.min("imdbID").alias("imdb_id"))
    order = Window.partitionBy("title").orderBy(F.col("release").asc_nulls_last())
    return (
        per_day.withColumns({"place": F.row_number().over(order), "until": F.lead("release").over(order)})
        .where(F.col("release").isNotNull() | (F.col("place") == 1))
        .select("title", "imdb_id", "release", F.when(F.col("place") > 1, F.col("release")).alias("since"), "until")
    )


def single_film_daily_revenue(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Each revenue row that reaches the fact, once, with the film released last on or before its date."""
    date = F.col("date")
    in_period = F.when(date.isNull(), F.col("since").isNull()).otherwise(
        (F.col("since").isNull() | (date >= F.col("since"))) & (F.col("until").isNull() | (date < F.col("until"))))
    rows = matched_revenues(revenues).drop("title")
    return spread_join(rows, "_clean_title", film_periods(film), "title", in_period).select(
        "date", "title", "imdb_id", "release", "distributor", "theaters", "revenue")


def title_aliases(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Film title of every revenue title that matches one only by a looser form: ``revenue_title, film_title``.

    Case, Unicode form, spacing and trailing edition notes are ignored, the
    closest form with a film deciding. Titles that match a film exactly are no
    aliases.
    """
    titles = film.where(F.col("Title").isNotNull()).select(F.col("Title").alias("film_title")).distinct()
    spellings = revenues.where(F.col("title").isNotNull()).select(F.col("title").alias("revenue_title")).distinct()
    unmatched = spellings.withColumn("cleaned", clean_title("revenue_title")).join(
        titles, F.col("cleaned") == F.col("film_title"), "left_anti")
    forms = unmatched.select("revenue_title", F.posexplode(title_forms(F.col("revenue_title"), F.col("cleaned"))).alias("place", "form"))
    folded = titles.groupBy(nfkc_casefold_spaces("film_title").alias("form")).agg(F.min("film_title").alias("film_title"))
    return forms.join(folded, "form").groupBy("revenue_title").agg(F.min_by("film_title", "place").alias("film_title"))


def title_alias_resolution(revenues: DataFrame, film: DataFrame, store) -> DataFrame:
    """Save the alias table and the daily revenue fact built through it; returns what each alias adds.

    ``store`` receives ``title_aliases`` and ``fact_daily_revenue``, whose
    column ``alias`` holds the revenue title of rows that only an alias matched.
    """
    aliases = store.write(title_aliases(revenues, film), "title_aliases")
    named = revenues.join(aliases, F.col("title") == F.col("revenue_title"), "left")
    fact = store.write(fact_daily_revenue(named, dim_film(film), F.col("film_title"), F.col("revenue_title").alias("alias")),
                       "fact_daily_revenue")
    gained = fact.where(F.col("alias").isNotNull()).groupBy("alias").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").alias("revenue"))
    return aliases.join(gained, F.col("revenue_title") == F.col("alias"), "left").select(
        "revenue_title", "film_title", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "revenue")
