"""Film metadata documents stored as JSON files, and empty raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import FILM_SCHEMA, RAW_SCHEMAS


def read_film_documents(spark: SparkSession, path: str) -> DataFrame:
    """Film documents from JSON Lines files, decoded into the 26-column schema.

    Keys are matched case-sensitively; unknown keys are ignored and missing
    keys give NULL.
    """
    return spark.read.schema(FILM_SCHEMA).option("mode", "PERMISSIVE").json(path)


def create_raw_tables(store, replace: bool = False) -> list[str]:
    """Create empty, typed raw tables in ``store``; existing ones are kept unless ``replace``.

    Returns the names of the tables written.
    """
    written = []
    for name, schema in RAW_SCHEMAS.items():
        if replace or not store.has(name):
            store.write(store.spark.createDataFrame([], schema), name)
            written.append(name)
    return written
