"""A stored table split by a hash of its key, so that a change rewrites only the parts that hold changed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.operators.membership import split_by_keys

PARTS = 64


class PartedTable:
    """Parquet folders ``part=0`` to ``part=<parts - 1>`` under ``path``.

    ``parts`` must stay the same for the life of a table. More parts make small
    changes cheaper; each part may still hold many files. Rows without a key are
    spread by their other columns, since no change can name them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = PARTS):
        self.spark, self.path, self.key, self.parts = spark, path.rstrip("/"), key, parts

    def exists(self) -> bool:
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)

    def _part(self, rows: DataFrame) -> Column:
        others = [name for name in rows.columns if name not in (self.key, "part")]
        spread = F.when(F.col(self.key).isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(self.key))
        return F.pmod(spread, F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Numbers of the parts that the keys of ``rows`` belong to, ``parts`` at most."""
        return [r.part for r in rows.select(self._part(rows).alias("part")).distinct().collect()]

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some parts; other folders are not opened."""
        rows = self.spark.read.parquet(self.path)
        return (rows if parts is None else rows.where(F.col("part").isin(parts))).drop("part")

    def create(self, rows: DataFrame) -> None:
        self._write(self._dealt(rows), "errorifexists")

    def upsert(self, rows: DataFrame) -> list[int]:
        """Put ``rows`` in place of all stored rows with their keys; returns the numbers of the parts rewritten.

        The new parts are complete before the first old one is replaced: Spark
        writes them beside the table and moves them in at the end. A run that
        stops in between leaves each part either old or new, and the same call
        brings the rest up to date. Rows that stay are not shuffled, since the
        files they come from hold one part each.
        """
        parts = self.parts_of(rows)
        if parts:
            stored = self.spark.read.parquet(self.path).where(F.col("part").isin(parts))
            maybe, others = split_by_keys(stored, rows, self.key)
            moved = maybe.drop("part").join(rows.select(self.key), self.key, "left_anti").unionByName(rows)
            self._write(others.unionByName(self._dealt(moved)), "overwrite")
        return sorted(parts)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", self._part(rows)).hint("rebalance", "part")

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path))
