"""Access to the raw tables of one data folder.

A data folder holds one Parquet table per raw input, named
``<table>.parquet`` (a file or a folder of part files). Tables are read
with their declared schema so a drifting upstream schema fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import RAW_SCHEMAS


@dataclass
class RawTables:
    """The raw tables under ``root``; ``overrides`` maps a table to another path."""

    spark: SparkSession
    root: str
    overrides: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.overrides.get(name, f"{self.root.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    @property
    def film(self) -> DataFrame:
        return self.table("film")

    @property
    def film_temp(self) -> DataFrame:
        return self.table("film_temp")

    @property
    def revenues(self) -> DataFrame:
        return self.table("revenues_per_day")

    @property
    def revenue_csv(self) -> DataFrame:
        return self.table("revenue_csv")

    @property
    def lookups(self) -> DataFrame:
        return self.table("lookup_responses")
