"""Adding promoted films to a saved warehouse without building it anew.

The warehouse joins films with genres, people, ratings and revenue by title. A
join over old and new films equals the join over the old ones plus two parts:
new rows with all film keys, and old rows with the new keys. Only these parts
are built, from the films that share a title with a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.operators.scratch import Scratch
from marquee.plans import warehouse as W
from marquee.plans.ingest import promote_films
from marquee.schemas import REVENUE_COLUMNS
from marquee.sources.batches import BatchTables

BY_TITLE = {
    "film_genre": W.film_genre, "dim_director": W.dim_director, "dim_actor": W.dim_actor, "dim_writer": W.dim_writer, "fact_rating": W.fact_rating}


def save_warehouse(tables: BatchTables, film: DataFrame, revenues: DataFrame) -> None:
    """Save the raw films and the whole warehouse over them as the first batch."""
    tables.add({"film": film, **W.build_warehouse(film, revenues).tables()})


def backfill_promoted_films(tables: BatchTables, film_temp: DataFrame, revenues: DataFrame) -> DataFrame:
    """Promote landed films and add what they bring to all tables; returns the revenue that now reaches the fact.

    ``tables`` holds ``film`` and the ten warehouse tables. Afterwards each
    equals a rebuild over ``film`` with the new films in it. Existing rows and
    keys stay as they are, and a second run adds nothing. Rows returned:
    ``date, title, imdb_id, distributor, theaters, revenue``, one for each
    revenue row and new film with its title.
    """
    scratch = Scratch(tables.spark, "backfill")
    film = tables.read("film")
    new = scratch.save(promote_films(film_temp, film), "new-films")
    titles = new.select(F.col("Title").alias("new_title")).distinct()
    known = film.join(titles, F.col("Title") == F.col("new_title"), "left_semi")
    new_keys = scratch.save(W.dim_film(new), "new-keys")
    known_keys = tables.read("dim_film").join(titles, F.col("title") == F.col("new_title"), "left_semi")
    gained = scratch.save(W.matched_revenues(revenues).join(titles, F.col("_clean_title") == F.col("new_title"), "left_semi")
                          .select(*REVENUE_COLUMNS), "gained")

    def unknown(rows: DataFrame, table: str) -> DataFrame:
        return rows.join(tables.read(table).select(F.col("id").alias("known_id")), F.col("id") == F.col("known_id"), "left_anti")

    tables.add({
        "dim_film": new_keys,
        "dim_genre": unknown(W.dim_genre(new), "dim_genre"),
        "dim_person": unknown(W.dim_person(new), "dim_person"),
        "dim_distributor": unknown(W.dim_distributor(gained), "dim_distributor"),
        **{name: build(new, new_keys.unionByName(known_keys)).unionByName(build(known, new_keys)) for name, build in BY_TITLE.items()},
        "fact_daily_revenue": W.fact_daily_revenue(gained, new_keys),
        "film": new,
    })
    films = new.select(F.col("Title").alias("film_title"), F.col("imdbID").alias("imdb_id"))
    return W.matched_revenues(gained).join(films, F.col("_clean_title") == F.col("film_title")).select(
        "date", F.col("film_title").alias("title"), "imdb_id", "distributor", "theaters", "revenue")
