"""Tables that grow by whole batches, several of them at a time.

A batch is a folder of ordinary Parquet files under each table it adds to, so
existing rows are neither read nor written again. The batch counts from the
moment its files in the ``last`` table are complete; what a stopped run leaves
behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTables:
    def __init__(self, spark: SparkSession, root: str, last: str):
        self.spark, self.root, self.last = spark, root.rstrip("/"), last

    def batches(self) -> list[str]:
        """Complete batches, oldest first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.last}/*/_SUCCESS")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
        return [x.getPath().getParent().getName() for x in sorted(files, key=lambda x: (x.getModificationTime(), x.getPath().toString()))]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{table}/{batch}" for batch in self.batches()])

    def add(self, tables: dict[str, DataFrame]) -> None:
        """Add one batch of rows to all tables; every batch has to name the same ones."""
        batch = uuid.uuid4().hex
        for name in sorted(tables, key=lambda name: name == self.last):
            tables[name].write.parquet(f"{self.root}/{name}/{batch}")
