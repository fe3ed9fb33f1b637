"""Sample a corpus so that its sources reach target weights.

A source with rate r should appear r times on average. Each document draws
its number of copies from a Poisson distribution with that mean, by inverting
the distribution at a number hashed from the seed and the document: small rates
thin a source out, large ones repeat it, and the same seed always gives the
same corpus, whatever the cluster or a retried task does.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, lgamma, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marquee.operators.scratch import Scratch


def poisson_steps(mean: float) -> list[float]:
    """Cumulative chances of 0, 1, 2, ... copies, until they reach 1 in double precision."""
    if not mean > 0:
        return []
    counts = np.arange(ceil(mean + 12 * sqrt(mean) + 40))
    chances = np.exp(counts * np.log(mean) - mean - np.array([lgamma(k + 1) for k in counts]))
    steps = np.cumsum(chances)
    return steps[steps < 1 - 2**-52].tolist()


def source_rates(documents: DataFrame, weights: Mapping[str | None, float] | None = None, tempering: float = 0.7,
                 budget: float = 1.0) -> DataFrame:
    """Mean number of copies per document of each source: ``source, size, rate``.

    ``weights`` are target shares of the text by source, in any unit; sources
    that it leaves out get none. Without it, a source weighs its size to the
    power ``tempering``, which lifts small sources. The sample holds about
    ``budget`` times the input's bytes. Sources without text have rate 0.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.octet_length("text").cast("double")).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(tempering)))
    else:
        given = documents.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()], "wanted string, weight double")
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted")
    weighed = weighed.where("size > 0 and weight > 0")
    whole = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    wanted = F.lit(budget * (whole["size"] or 0.0)) * F.col("weight") / F.lit(whole["weight"] or 1.0)
    return weighed.select("source", "size", (wanted / F.col("size")).alias("rate"))


def mix(documents: DataFrame, weights: Mapping[str | None, float] | None = None, tempering: float = 0.7,
        budget: float = 1.0, seed: int = 0) -> DataFrame:
    """The sampled corpus in random order: all input columns and ``copy_number`` (from 1).

    See :func:`source_rates` for the parameters. NULL is a source of its own.
    Documents of a source without weight or text give no rows, nor do those
    that draw 0. Rows with the same ``doc_id`` and text draw alike. An input
    column named ``copy_number`` is replaced.
    """
    steps = F.pandas_udf(lambda rates: pd.Series([poisson_steps(rate) for rate in rates]), "array<double>")
    rates = Scratch(documents.sparkSession, "mixing").save(
        source_rates(documents, weights, tempering, budget).select("source", steps("rate").alias("steps")), "rates")
    row = F.struct(*[documents[name] for name in documents.columns if name.lower() != "copy_number"])
    draws = documents.select(row.alias("document"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    chance = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53)
    copies = (
        draws.join(rates, F.col("document.source").eqNullSafe(F.col("source")))
        .withColumn("copies", F.size(F.filter("steps", lambda step: step <= chance))).where("copies > 0")
        .select("document", "draw", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_number"))
        .withColumn("place", F.xxhash64("draw", "copy_number", F.lit(seed)))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("document.*", "copy_number")
