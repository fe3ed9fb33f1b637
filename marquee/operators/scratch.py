"""Intermediate results saved under the shared checkpoint folder.

Iterative jobs save their state each round as Parquet and read it back. This
cuts the lineage like ``checkpoint()`` does, survives the loss of executors
(the files live on shared storage), and gives the optimizer real file sizes
as statistics; ``checkpoint()`` instead carries the estimates of the
original plan forward, and join estimates multiplied round after round grow
without bound. Folders are removed only when this object created them: old
rounds by :meth:`Scratch.release`, everything else when the application ends,
since results may read it until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import work_folder


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_folder(spark, job)
        self._made: list[str] = []
        self._count = 0
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)

    def save(self, df: DataFrame, name: str, rolling: bool = False, by: str | None = None) -> DataFrame:
        """Write ``df`` to a new folder and return it read back.

        ``rolling`` marks per-round state that :meth:`release` may remove once
        newer rounds exist. ``by`` names a column with few values that later
        reads filter on; each value gets files of its own.
        """
        self._count += 1
        path = f"{self.root}/{name}-{self._count:05d}"
        df.write.mode("errorifexists").parquet(path, partitionBy=by)
        if rolling:
            self._made.append(path)
        return self.spark.read.parquet(path)

    def release(self, keep_last: int = 2) -> None:
        """Remove all but the newest ``keep_last`` rolling folders this object wrote."""
        if len(self._made) <= keep_last:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        old, self._made = self._made[:-keep_last], self._made[-keep_last:]
        for path in old:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
