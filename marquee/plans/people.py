"""Reports on the network of people and genres that film documents describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.functions import list_items
from marquee.operators.graph import connected_components, pagerank_by_membership
from marquee.plans.warehouse import Warehouse, credited_names


def credit_groups(film: DataFrame) -> DataFrame:
    """Film rows as groups of distinct credited names, identical groups counted.

    Returns ``group`` (a hash of the sorted name list), ``node`` (a name) and
    ``weight`` (how many film rows have exactly that list of names).
    """
    names = F.array_sort(F.array_distinct(credited_names(film)))
    sets = film.select(names.alias("names")).where(F.size("names") > 0).groupBy("names").agg(
        F.count(F.lit(1)).alias("weight"))
    return sets.select(
        F.sha2(F.to_json("names"), 256).alias("group"), F.explode("names").alias("node"), "weight")


def co_credit_components(film: DataFrame) -> DataFrame:
    """Every credited person with the connected community of people sharing film credits."""
    comps = connected_components(credit_groups(film))
    return comps.select(F.col("node").alias("name"), "component", "size")


def person_influence_rank(film: DataFrame) -> DataFrame:
    """PageRank of people over the co-credit graph weighted by shared film rows."""
    ranks = pagerank_by_membership(credit_groups(film))
    return ranks.select(F.col("node").alias("name"), "rank")


def genre_pair_cooccurrence(film: DataFrame) -> DataFrame:
    """Genre pairs listed on the same film row, with lift against independence.

    Pairs are formed within one row's own (short) genre list; counts are
    combined per pair with a partial aggregation.
    """
    genres = film.select(F.array_sort(F.array_distinct(list_items("Genre"))).alias("g")).where(F.size("g") > 0)
    genres = genres.groupBy("g").agg(F.count(F.lit(1)).alias("m"))
    total = genres.agg(F.sum("m").alias("F")).scalar()
    singles = genres.select(F.explode("g").alias("genre"), "m").groupBy("genre").agg(F.sum("m").alias("f"))
    pairs = genres.select(
        F.explode(F.expr("flatten(transform(g, (a, i) -> transform(slice(g, i + 2, size(g)), b -> named_struct('a', a, 'b', b))))")).alias("p"),
        "m",
    ).groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(F.sum("m").alias("films"))
    fa = singles.select(F.col("genre").alias("genre_a"), F.col("f").alias("fa"))
    fb = singles.select(F.col("genre").alias("genre_b"), F.col("f").alias("fb"))
    joined = pairs.join(fa, "genre_a").join(fb, "genre_b")
    lift = F.col("films").cast("double") * total.cast("double") / (F.col("fa").cast("double") * F.col("fb").cast("double"))
    return joined.select("genre_a", "genre_b", "films", lift.alias("lift"))


def person_collaboration_pairs(wh: Warehouse) -> DataFrame:
    """Director-actor pairs on the same film keys: number of films and their combined revenue."""
    people = wh.dim_person.select(F.col("id").alias("_pid"), "name")
    directors = wh.dim_director.join(people, F.col("dim_person_id") == F.col("_pid")).select(
        "dim_film_id", F.col("name").alias("director")).distinct()
    actors = wh.dim_actor.join(people, F.col("dim_person_id") == F.col("_pid")).select(
        "dim_film_id", F.col("name").alias("actor")).distinct()
    revenue = wh.film_revenue().select("dim_film_id", "revenue")
    pairs = directors.join(actors, "dim_film_id").join(revenue, "dim_film_id", "left")
    return pairs.groupBy("director", "actor").agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue").alias("revenue"))
