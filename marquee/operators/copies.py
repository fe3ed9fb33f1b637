"""Re-expand counted copies of identical rows, numbering each copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Copies are generated in blocks of this many rows; blocks are spread over
# tasks, so a group holding a large share of all rows is still emitted in
# parallel rather than by a single task.
COPY_BLOCK = 100_000


def expand_copies(df: DataFrame, count_col: str, copy_col: str = "copy", block: int = COPY_BLOCK) -> DataFrame:
    """One row per copy: each input row stands for ``count_col`` identical rows.

    Adds ``copy_col`` numbered 1..count within each input row. The input is
    usually the result of ``groupBy(all columns).count()``, which is computed
    with map-side partial aggregation and is therefore safe for hot groups.
    Every row is cut into blocks of copies, and the blocks are spread over tasks.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    cnt = F.col(count_col)
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((cnt - 1) / block).cast("long"))))
    spread = blocks.repartition(parts)
    first = F.col("_block") * block + 1
    last = F.least(cnt, (F.col("_block") + 1) * block)
    return spread.withColumn(copy_col, F.explode(F.sequence(first, last))).drop("_block")
