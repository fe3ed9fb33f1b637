"""Versioned Parquet tables in one folder, for jobs that replace or grow tables.

Each write creates a new version folder ``<root>/<table>/v<NNNNNN>``; readers
use the newest version that Spark committed (it holds ``_SUCCESS``). A job
that dies mid-write leaves an uncommitted folder that readers ignore, so a
rerun starts again from the last committed state and never reads a
half-written table. A table without versions is read from its *seed* path,
e.g. the raw table of a data folder, which is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None,
                 schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.schemas = dict(schemas or {})

    # -- file system access through Hadoop, so any cluster file system works --
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _versions(self, name: str) -> list[str]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if n.startswith("v") and n[1:].isdigit())

    def committed_path(self, name: str) -> str | None:
        for version in reversed(self._versions(name)):
            path = f"{self.root}/{name}/{version}"
            if self.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def path(self, name: str) -> str:
        found = self.committed_path(name)
        if found:
            return found
        if name in self.seeds:
            return self.seeds[name]
        raise FileNotFoundError(f"table {name} has no committed version under {self.root}")

    def has(self, name: str) -> bool:
        return self.committed_path(name) is not None or name in self.seeds

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(self.path(name))

    def read_before(self, name: str, version: int) -> DataFrame | None:
        """The rows of all committed versions of ``name`` older than ``version`` together, None without any."""
        older = [int(v[1:]) for v in self._versions(name) if int(v[1:]) < version]
        paths = [f"{self.root}/{name}/v{number:06d}" for number in older if self.is_committed(name, number)]
        return self.spark.read.parquet(*paths) if paths else None

    # -- writes -------------------------------------------------------------
    def is_committed(self, name: str, version: int) -> bool:
        return self.exists(f"{self.root}/{name}/v{version:06d}/_SUCCESS")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              version: int | None = None) -> DataFrame:
        """Replace ``name`` with ``df`` as a new version; returns the table as saved.

        ``version`` pins the version number, e.g. to a streaming batch id, so
        a replayed batch can see that its write already committed.
        """
        existing = self._versions(name)
        number = version if version is not None else (int(existing[-1][1:]) + 1 if existing else 1)
        path = f"{self.root}/{name}/v{number:06d}"
        if version is not None and self.exists(path):
            writer_mode = "overwrite"
        else:
            writer_mode = "errorifexists"
        writer = df.write.mode(writer_mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add the rows of ``df`` to ``name`` as a new version holding old and new rows."""
        if self.has(name):
            df = self.read(name).unionByName(df)
        return self.write(df, name)
