"""What credited people are worth to a film's earnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.functions.text import strip_ws
from marquee.operators.ridge import member_effects
from marquee.plans.film_matching import single_film_daily_revenue
from marquee.plans.warehouse import credited_names


def person_names(film: DataFrame) -> Column:
    """Everyone credited on a film row in any role, without notes such as '(story)'; 'N/A' is nobody."""
    bare = F.transform(credited_names(film), lambda name: strip_ws(F.regexp_replace(name, r"(?U)(?:\s*\([^()]*\))+\z", "")))
    return F.filter(bare, lambda name: (name != "") & (name != "N/A"))


def person_earnings_effect(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Factor by which each person scales a film's earnings, the film's other people accounted for: ``name, films, multiplier``.

    A film is a pair of imdbID and title with a revenue above 0; a title's
    revenue goes to one film per day. The logarithm of its revenue is explained
    by its people, with few films pulling a person's effect towards none (1).
    """
    key = F.to_json(F.struct("imdb_id", "title")).alias("group")
    earned = single_film_daily_revenue(revenues, film).groupBy("imdb_id", "title").agg(F.sum("revenue").alias("revenue"))
    values = earned.where("revenue > 0").select(key, F.log("revenue").alias("value"))
    people = film.select(F.col("imdbID").alias("imdb_id"), F.col("Title").alias("title"), F.explode(person_names(film)).alias("node"))
    effects = member_effects(people.select(key, "node").distinct(), values)
    return effects.select(F.col("node").alias("name"), F.col("groups").alias("films"), F.exp("effect").alias("multiplier"))
