"""Scratch storage for intermediate tables, with eager cleanup to limit disk usage.

Checkpoints and shuffle files remain on disk until the JVM garbage-collects their handles. A job with
many steps, each writing about as much data as the corpus, has to free that space as it runs.
"""

from __future__ import annotations

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattshed.storage.files import resolve
from wattshed.workspace import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so start size checks at the first row and keep row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the ``with`` block ends.

    Its tables outlive any executor. A result that is to outlive the block must be checkpointed.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet, clean up its shuffle files, and return a DataFrame that reads the stored table."""
        path = f"{self._folder}/{next(self._numbers)}"
        conf = self._spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**PARQUET_OPTIONS).parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, path: str) -> None:
        fs, hadoop_path = resolve(self._spark, path)
        fs.delete(hadoop_path, True)
