"""Helpers for reading tables as file streams and processing all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import billing, solar
from wattshed.period import Period
from wattshed.sources import Tables, schemas
from wattshed.sources.footers import with_stored_crs
from wattshed.storage import files

# Approximate micro-batch size when processing a backlog. Files are never split across batches.
MAX_BATCH_BYTES = 16 << 30
# By default, Spark silently skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    tables: Tables, table_name: str, landing_dir: str | None, batch_bytes: int
) -> DataFrame:
    """Stream Parquet files from ``landing_dir``, falling back to the source table's path.

    Files are read in place, so a later run picks up exactly the files added since. Coordinates use the CRS of
    the files present at startup. If those files mix units, the stream is rejected before consuming any of them,
    so the offending file can simply be removed.
    """
    path = landing_dir or tables.path(table_name)
    if path is None:
        raise ValueError(
            f"a stream reads files, so give a landing_dir or a source folder for {table_name}"
        )
    reader = tables.spark.readStream.schema(schemas.schema_with_crs(table_name))
    configured_reader = reader.options(
        maxFileAge=MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
        recursiveFileLookup=True,
    )
    if schemas.COLUMN_CRS.keys().isdisjoint(schemas.COLUMNS[table_name]):
        return configured_reader.parquet(path)
    static_df = tables.spark.read.schema(schemas.ddl(table_name)).parquet(
        path, recursiveFileLookup=True
    )
    return with_stored_crs(configured_reader.parquet(path), static_df)


def read_export_stream(
    tables: Tables, landing_dir: str | None, batch_bytes: int
) -> DataFrame:
    """Stream positive readings. Only filters and projections on the stream itself are pushed down to the scan."""
    return (
        read_table_stream(tables, "interval_reads", landing_dir, batch_bytes)
        .filter(solar.is_exporting())
        .drop("received_at")
    )


def read_energy_stream(
    tables: Tables, period: Period, landing_dir: str | None, batch_bytes: int
) -> DataFrame:
    """Stream a period's energy billing lines, dropping the columns that no report uses."""
    lines = billing.energy_lines(
        read_table_stream(tables, "billing_lines", landing_dir, batch_bytes)
    )
    return lines.filter(billing.ends_in(period.whole_months())).drop(
        "line_id", "start_date", "posted_at"
    )


def load_or_materialize(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the snapshot at ``path``, materializing it on first use so every stream restart sees the same rows."""
    if not files.exists(spark, f"{path}/_COMPLETE"):
        build().write.mode("overwrite").parquet(path)
        files.write_text(spark, f"{path}/_COMPLETE", "")
    return spark.read.parquet(path)


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], store_dir: str
) -> None:
    """Process all available micro-batches since the store's last checkpoint, then stop."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store_dir}/progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
