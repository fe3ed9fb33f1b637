"""One record per film, the people behind a name, and the runs a film had in theatres.

A film is a distinct pair of imdbID and Title, with NULLs equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.functions.text import strip_ws
from marquee.operators.graph import components_of_edges
from marquee.operators.scratch import Scratch
from marquee.plans.earnings import person_names
from marquee.plans.film_matching import single_film_daily_revenue
from marquee.plans.warehouse import with_clean_title
from marquee.schemas import FILM_COLUMNS

# Days without figures after which a film counts as released again.
PAUSE_DAYS = 28


def film_master_records(film: DataFrame) -> DataFrame:
    """Copies of a film document merged into one: the film columns and ``copies``.

    Each column is chosen by itself: of the copies that have a value, the one
    with the most votes, hence the newest, gives it. Ties go to the smallest value.
    """
    digits = strip_ws(F.replace(F.col("imdbVotes"), F.lit(","), F.lit("")))
    votes = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("decimal(38,0)"))
    fewest_last = F.coalesce(-votes, F.lit(1).cast("decimal(38,0)"))

    def chosen(name: str) -> Column:
        value = F.col(name)
        filled = F.size(value) > 0 if name == "Ratings" else (value != "N/A") & (strip_ws(value) != "")
        return F.min(F.when(filled, F.struct("fewest_last", value.alias("value"))))["value"].alias(name)

    keys = ["imdbID", "Title"]
    merged = film.withColumn("fewest_last", fewest_last).groupBy(*keys).agg(
        *[chosen(name) for name in FILM_COLUMNS if name not in keys], F.count(F.lit(1)).alias("copies"))
    return merged.select(*FILM_COLUMNS, "copies")


def namesake_groups(film: DataFrame) -> DataFrame:
    """Films of each credited name, split into the people it may stand for: ``name, imdb_id, title, person, people``.

    Two films belong to one person if they share another name, directly or over
    further films of the name. Persons are numbered by their first film.
    """
    scratch = Scratch(film.sparkSession, "namesakes")
    key = F.struct(F.col("imdbID").alias("imdb_id"), F.col("Title").alias("title")).alias("film")
    credits = scratch.save(film.select(key, F.explode(person_names(film)).alias("name")).distinct()
                           .withColumn("node", F.monotonically_increasing_id()), "credits")

    # Only names with several films can link films, which leaves few pairs of names per film.
    busy = credits.groupBy("name").agg(F.count(F.lit(1)).alias("films")).where("films > 1")
    several = scratch.save(credits.join(busy, "name", "left_semi"), "several")
    together = several.join(several.select("film", F.col("name").alias("other")), "film").where("name <> other")
    firsts = together.groupBy("name", "other").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    groups = components_of_edges(together.join(firsts, ["name", "other"]).where("node <> a").select("a", F.col("node").alias("b")))

    placed = credits.join(groups, "node", "left").select("name", "film", F.coalesce("component", "node").alias("group"))
    order = F.struct(*[x for part in ("imdb_id", "title") for x in (F.col(f"film.{part}").isNull().alias(f"no_{part}"), F.col(f"film.{part}"))])
    of_name = Window.partitionBy("name")
    persons = placed.groupBy("name", "group").agg(F.min(order).alias("first")).select(
        "name", "group", F.row_number().over(of_name.orderBy("first")).cast("long").alias("person"),
        F.count(F.lit(1)).over(of_name).alias("people"))
    return placed.join(persons, ["name", "group"]).select("name", "film.imdb_id", "film.title", "person", "people")


def film_release_runs(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Separate runs of each film: its dates, days, revenue, and how far it got beyond its opening (``legs``).

    A run ends when no figure follows within ``PAUSE_DAYS``. Revenue is summed
    per cleaned title and day before films are looked up, so that a title with
    very many rows does not slow the join. As each title has one film on a day,
    the figures found are then those of the film's days.
    """
    dated = revenues.where("distributor is not null and date is not null").select("date", "title", "revenue")
    daily = with_clean_title(dated).groupBy("date", F.col("_clean_title").alias("title")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    figures = single_film_daily_revenue(daily.withColumns({"distributor": F.lit("all"), "theaters": F.lit(None).cast("string")}), film)
    in_time = Window.partitionBy("imdb_id", "title").orderBy("date")
    previous = F.lag("date").over(in_time)
    starts = figures.withColumn("start", F.when(previous.isNull() | (F.date_diff("date", previous) > PAUSE_DAYS), F.col("date")))
    runs = starts.withColumns({"run": F.count("start").over(in_time), "first_date": F.max("start").over(in_time)})
    totals = runs.groupBy("imdb_id", "title", "run", "first_date").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.date_diff("date", "first_date") <= 2, F.col("revenue"))).alias("opening_revenue"), F.sum("revenue").alias("revenue"))
    legs = F.when(F.col("opening_revenue") != 0, F.col("revenue").cast("double") / F.col("opening_revenue"))
    return totals.select("imdb_id", "title", "run", "first_date", "last_date", "days", "opening_revenue", "revenue", legs.alias("legs"))
