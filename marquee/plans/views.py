"""The ten analytic views over the warehouse.

Each view is a function of a :class:`Warehouse` returning a lazy DataFrame.
Revenue is summed per film key first (``Warehouse.film_revenue``) and only
then joined to bridges: every bridge row of a film receives the film's whole
revenue, so summing per film before the join gives the same totals, NULLs
included, while the join handles one row per film instead of one per daily
figure. Ratings are reduced per film the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.functions import list_items, rating_score
from marquee.functions.numeric import mean_rounded_half_away, mean_tenths_half_up
from marquee.plans.warehouse import Warehouse


def _films(wh: Warehouse) -> DataFrame:
    return wh.dim_film.select(F.col("id").alias("dim_film_id"), "title")


def _people(wh: Warehouse) -> DataFrame:
    return wh.dim_person.select(F.col("id").alias("dim_person_id"), "name")


def film_rating_stats(wh: Warehouse) -> DataFrame:
    """Per film key: exact score sum, scored rows, rows with a source, all rating rows."""
    score = rating_score("value")
    return wh.fact_rating.groupBy("dim_film_id").agg(
        F.sum(score).alias("score_total"),
        F.count(score).alias("scored"),
        F.count("source").alias("sources"),
        F.count(F.lit(1)).alias("rating_rows"),
    )


def person_title_rating_view(wh: Warehouse) -> DataFrame:
    """Mean normalised rating per credited person and film title (roles merged).

    Every (credit, rating row) pair of the same film counts once, so the mean
    is the credit-weighted combination of per-film score sums and counts.
    """
    credits = wh.credits().select("dim_film_id", "dim_person_id")
    stats = film_rating_stats(wh)
    pairs = credits.join(stats, "dim_film_id").join(_films(wh), "dim_film_id").join(_people(wh), "dim_person_id")
    agg = pairs.groupBy("name", "title").agg(
        F.sum("score_total").alias("_total"), F.sum("scored").alias("_scored")
    )
    return agg.select("name", "title", mean_tenths_half_up("_total", "_scored").alias("avg_rating"))


def _film_list_revenue(wh: Warehouse, list_col: str, out: str) -> DataFrame:
    items = wh.dim_film.select(
        F.col("id").alias("dim_film_id"), "title", F.explode(list_items(list_col)).alias(out)
    )
    joined = items.join(wh.film_revenue(), "dim_film_id")
    return joined.groupBy("title", out).agg(F.sum("revenue").alias("revenue"))


def film_country_view(wh: Warehouse) -> DataFrame:
    """A film's whole revenue against each of its countries, per title."""
    return _film_list_revenue(wh, "country", "country")


def film_language_view(wh: Warehouse) -> DataFrame:
    """A film's whole revenue against each of its languages, per title."""
    return _film_list_revenue(wh, "language", "language")


def _role_revenue(wh: Warehouse, bridge: DataFrame) -> DataFrame:
    joined = bridge.join(wh.film_revenue(), "dim_film_id").join(_films(wh), "dim_film_id").join(_people(wh), "dim_person_id")
    return joined.groupBy("title", "name").agg(F.sum("revenue").alias("revenue"))


def director_film_revenue_view(wh: Warehouse) -> DataFrame:
    """Revenue per title and credited director."""
    return _role_revenue(wh, wh.dim_director)


def actor_film_revenue_view(wh: Warehouse) -> DataFrame:
    """Revenue per title and credited actor."""
    return _role_revenue(wh, wh.dim_actor)


def writer_film_revenue_view(wh: Warehouse) -> DataFrame:
    """Revenue per title and credited writer."""
    return _role_revenue(wh, wh.dim_writer)


def film_genres_view(wh: Warehouse) -> DataFrame:
    """Each title's genres in code-point order joined by ', ', one entry per bridge row.

    Bridge rows are first counted per (title, genre); the text is then built
    from those counts, so no list of bridge rows is collected.
    """
    genres = wh.dim_genre.select(F.col("id").alias("dim_genre_id"), "genre")
    counts = (
        wh.film_genre.join(_films(wh), "dim_film_id")
        .join(genres, "dim_genre_id")
        .groupBy("title", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pieces = counts.groupBy("title").agg(F.sort_array(F.collect_list(F.struct("genre", "n"))).alias("_g"))
    text = F.array_join(F.transform("_g", lambda g: F.repeat(F.concat(g["genre"], F.lit(", ")), g["n"].cast("int"))), "")
    return pieces.select("title", text.alias("_t")).select("title", F.expr("left(_t, length(_t) - 2)").alias("genres"))


def revenue_for_genre(wh: Warehouse) -> DataFrame:
    """Total revenue per genre, each genre credited with its films' whole revenue; highest first."""
    genres = wh.dim_genre.select(F.col("id").alias("dim_genre_id"), "genre")
    joined = wh.film_genre.join(wh.film_revenue(), "dim_film_id").join(genres, "dim_genre_id")
    totals = joined.groupBy("genre").agg(F.sum("revenue").alias("revenue"))
    return totals.orderBy(F.desc_nulls_last("revenue"), F.asc("genre"))


def film_performance_overview(wh: Warehouse) -> DataFrame:
    """Scorecard per film key having both rating rows and revenue rows."""
    ratings = film_rating_stats(wh)
    revenue = wh.film_revenue()
    films = wh.dim_film.select(F.col("id").alias("dim_film_id"), "title", "box_office")
    joined = films.join(ratings, "dim_film_id").join(revenue, "dim_film_id")
    return joined.select(
        "title",
        mean_tenths_half_up("score_total", "scored").alias("avg_rating"),
        F.col("sources").alias("num_of_sources"),
        "box_office",
        mean_rounded_half_away("theaters_total", "fact_rows").alias("avg_num_of_theaters"),
        F.col("theaters_max").alias("max_num_of_theaters"),
    )


def revenue_tracker_view(wh: Warehouse) -> DataFrame:
    """Daily theaters and revenue per title across distributors, NULL counted as 0."""
    return wh.title_daily().select("date", "title", "theaters", "revenue")


VIEWS = {
    "person_title_rating_view": person_title_rating_view,
    "film_country_view": film_country_view,
    "film_language_view": film_language_view,
    "director_film_revenue_view": director_film_revenue_view,
    "actor_film_revenue_view": actor_film_revenue_view,
    "writer_film_revenue_view": writer_film_revenue_view,
    "film_genres_view": film_genres_view,
    "revenue_for_genre": revenue_for_genre,
    "film_performance_overview": film_performance_overview,
    "revenue_tracker_view": revenue_tracker_view,
}
