"""Meter ID consistency checks across source systems."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators import cells
from wattshed.sources import Source, Tables

# Maps each table that contains meter IDs to its row count column in the output.
ROW_COUNTS = {
    "billing_lines": "billing_rows",
    "meter_locations": "location_rows",
    "meter_history": "history_rows",
    "interval_reads": "reading_rows",
}


def meter_id_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find meter IDs that are formatted inconsistently or missing from billing, locations or history.

    The reports join on exact IDs, so they split or drop these meters. ``match_id`` is the normalised ID:
    spaces trimmed and ASCII letters uppercased. Each table is pre-aggregated by ID before the comparison.
    """
    tables = Tables(spark, source)
    id_counts = cells.append(
        tables.read(table)
        .filter("meter_id IS NOT NULL")
        .groupBy("meter_id")
        .count()
        .withColumn("origin", F.lit(table))
        for table in ROW_COUNTS
    )
    return (
        id_counts.withColumn(
            "match_id",
            F.translate(F.trim("meter_id"), ascii_lowercase, ascii_uppercase),
        )
        .groupBy("match_id")
        .agg(
            *[
                F.expr(f"sum(if(origin = '{table}', count, 0)) AS {name}")
                for table, name in ROW_COUNTS.items()
            ],
            F.count_distinct("meter_id").alias("spellings"),
            F.expr("sum(if(meter_id = match_id, 0, count)) AS misspelt_rows"),
        )
        .filter("spellings > 1 OR least(billing_rows, location_rows, history_rows) = 0")
    )
