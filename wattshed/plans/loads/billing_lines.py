"""Validate raw billing lines and load them into a monthly table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import month_start
from wattshed.functions.energy import total_kwh
from wattshed.functions.rules import first_failed_check
from wattshed.operators import cells
from wattshed.operators.grouping import aggregate_in_ranges
from wattshed.sources import Source, Tables, schemas
from wattshed.storage.stores import open_store
from wattshed.storage.tables import MergeTable, ParquetTable
from wattshed.workspace import cached, checkpoint

METER_ID_PATTERN = r"\A[0-9A-Z]{10}\z"
ACCEPTED = "accepted"
QUARANTINE_KEYS = ["line_id", "status"]


class BillingStore:
    """Stores accepted lines, partitioned by end month, and rejected lines with their ``status``.

    Duplicates of a line are collapsed into one quarantine row with a ``line_count``, so a heavily
    duplicated line takes no more space or time to store than any other. If a line appears in
    several loads, the highest count is kept.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        line_schema = f"{schemas.ddl('billing_lines')}, the_month date"
        quarantine_schema = f"{line_schema}, line_count bigint, status string"
        self.accepted = ParquetTable(
            spark, f"{folder}/accepted", line_schema, ["the_month"]
        )
        self.quarantine = MergeTable(
            spark, f"{folder}/quarantine", quarantine_schema, "status", "the_month"
        )

    def load(self, lines: DataFrame) -> None:
        """Validate the lines and write those that are not already stored."""
        with cached(validate(lines)) as validated:
            self.accepted.append_new(
                validated.filter(F.col("status") == ACCEPTED),
                ["line_id"],
                arranged=True,
            )
            rejected = validated.filter(F.col("status") != ACCEPTED)
            existing = self.quarantine.read_around(rejected).selectExpr(
                *QUARANTINE_KEYS, "line_count AS stored_count"
            )
            changes = checkpoint(
                rejected.join(existing, QUARANTINE_KEYS, "left").filter(
                    "line_count > nvl(stored_count, 0)"
                )
            )
        self.quarantine.upsert(
            changes.filter("stored_count IS NOT NULL"), QUARANTINE_KEYS
        )
        self.quarantine.insert(changes.filter("stored_count IS NULL"))

    def summary(self) -> DataFrame:
        """Return (status, the_month, line_count, volume) totals for all stored lines."""
        accepted = self.accepted.read().withColumns(
            {"status": F.lit(ACCEPTED), "line_count": F.lit(1)}
        )
        return (
            cells.append([accepted, self.quarantine.read()])
            .groupBy("status", "the_month")
            .agg(
                F.sum("line_count").alias("line_count"),
                total_kwh(F.expr("volume * line_count")).alias("volume"),
            )
        )


def validate(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its ``status``, plus a 'repeat' row for any duplicates. Values are not corrected."""
    failed_check = first_failed_check(
        bad_meter=F.col("meter_id").rlike(METER_ID_PATTERN),
        no_end_date=F.expr("end_date IS NOT NULL"),
        bad_dates=F.expr("start_date IS NULL OR start_date <= end_date"),
        no_volume=F.expr("volume IS NOT NULL"),
        no_code=F.expr(
            "category_id IS NOT NULL AND units IS NOT NULL AND time_block IS NOT NULL"
        ),
    )
    with_month = lines.select(
        month_start("end_date").alias("the_month"), *lines.columns
    )
    return (
        aggregate_in_ranges(
            with_month, with_month.columns, F.count("*").alias("copies")
        )
        .withColumn("verdict", F.coalesce(failed_check, F.lit(ACCEPTED)))
        .selectExpr(
            *lines.columns,
            "the_month",
            "stack(2, verdict, 1L, 'repeat', copies - 1) AS (status, line_count)",
        )
        .filter("line_count > 0")
    )


def billing_lines_load(
    spark: SparkSession, source: Source, *, store_dir: str | None = None
) -> DataFrame:
    """Load the source's billing lines and return the stored line count and volume per status and month."""
    store = BillingStore(spark, open_store(spark, store_dir, "billing-lines"))
    store.load(Tables(spark, source).billing_lines)
    return store.summary()
