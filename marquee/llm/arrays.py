"""Model arrays that executors map into memory instead of each worker holding a copy."""

from __future__ import annotations

import io
import os
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from marquee.session import work_folder

MAPPED_FROM_BYTES = 4096


def publish(spark: SparkSession, job: str, arrays: dict[str, np.ndarray]) -> str:
    """Write the arrays to the shared folder and send them to every executor; returns their common name."""
    folder = work_folder(spark, job)
    name = os.path.basename(folder)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for part, array in arrays.items():
        buffer = io.BytesIO()
        np.save(buffer, array)
        target = f"{folder}/{name}-{part}.npy"
        path = jvm.org.apache.hadoop.fs.Path(target)
        out = path.getFileSystem(conf).create(path, False)
        try:
            out.write(bytearray(buffer.getvalue()))
        finally:
            out.close()
        spark.sparkContext.addFile(target)
    return name


@lru_cache(maxsize=8)
def mapped(name: str, parts: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Published arrays on an executor, mapped once per Python worker; small ones are read."""
    files = {part: SparkFiles.get(f"{name}-{part}.npy") for part in parts}
    return {part: np.load(file, mmap_mode="r" if os.path.getsize(file) > MAPPED_FROM_BYTES else None)
            for part, file in files.items()}
