"""Approximate analyses that use sketches and sampling to trade a small, known error for much lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import month_start
from wattshed.operators import cells, ranking, solar
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.storage.stores import open_store
from wattshed.storage.tables import ParquetTable

# 2 ** 14 registers give a standard error of 0.8% using at most 16 kB.
HLL_LOG_REGISTERS = 14
# Gives a rank error below 0.1% using at most about 100 kB.
KLL_SIZE = 4096
QUANTILES = {"p50_wh": 0.5, "p90_wh": 0.9, "p99_wh": 0.99}
# Sampling ranks meters within 2 ** 10 buckets per stratum, bucketed by the leading bits of their hash.
SAMPLE_BUCKET_BITS = 10


def meter_summaries(spark: SparkSession, store_dir: str) -> ParquetTable:
    """Return the table of HyperLogLog sketches of billed meters, one per council and month."""
    schema = "region_id string, meters binary, the_month date"
    return ParquetTable(spark, f"{store_dir}/meter_summaries", schema, ["the_month"])


def estimate_customers(summaries: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct meters from sketches by month, quarter and full period, per council and overall (null key)."""
    grains = f"""stack(3,
        'month', the_month,
        'quarter', trunc(the_month, 'quarter'),
        'year', DATE '{period.from_date}') AS (grain, period_start)"""
    return (
        summaries.filter(F.col("the_month").between(period.from_date, period.to_date))
        .selectExpr("*", grains)
        .withColumn("region_id", F.expr("explode(array(region_id, NULL))"))
        .groupBy("grain", "period_start", "region_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meter_estimate"))
    )


def approx_customer_numbers(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORTING_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Store an HLL sketch of billed meters per council and month, and estimate customer counts from the sketches.

    Monthly distinct counts are not additive, but sketches can be merged over any range of months.
    """
    tables = Tables(spark, source)
    summaries = meter_summaries(spark, open_store(spark, store_dir, "customer-numbers"))
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = (
        cells.consumption_entries(
            shared.meter_dimension_with_usage(tables, tables.lga, period)
        )
        .groupBy("region_id", "the_month")
        .agg(
            F.hll_sketch_agg(F.xxhash64("meter_id"), HLL_LOG_REGISTERS).alias("meters")
        )
    )
    summaries.replace_partitions(sketches, map(str, period.months()))
    return estimate_customers(summaries.read(), period)


def approx_export_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Count positive readings and estimate their median, 90th and 99th percentiles per council and month.

    Readings are pre-aggregated into one KLL sketch per meter and month before the shuffle, so a
    gateway with millions of readings does not cause skew.
    """
    tables = Tables(spark, source)
    return (
        tables.interval_reads.filter(
            solar.is_exporting() & F.col("read_at").isNotNull()
        )
        .groupBy("meter_id", month_start("read_at").alias("the_month"))
        .agg(
            F.count("*").alias("readings"),
            F.kll_sketch_agg_bigint("export_wh", KLL_SIZE).alias("sketch"),
        )
        .join(shared.meter_regions(tables, tables.lga), "meter_id")
        .groupBy("region_id", "the_month")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
                for name, q in QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def audit_meter_sample(
    spark: SparkSession,
    source: Source,
    *,
    one_in: int = 20,
    at_least: int = 3,
    seed: int = 1,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Draw a random sample of meters for manual audit, stratified by council and customer class.

    Each stratum contributes exactly ``ceil(stratum_size / one_in)`` meters, with a minimum of ``at_least``,
    capped at the stratum size. Meters are ordered by a seeded hash, so the sample is reproducible.
    The sampling weights in each stratum sum to its size.
    """
    tables = Tables(spark, source)
    stratum_keys = ["region_id", "customer_class"]
    population = cells.drop_unmapped(
        shared.meter_dimension(tables, tables.lga, period), stratum_keys
    ).select(
        *stratum_keys,
        "meter_id",
        F.xxhash64(F.lit(seed), *stratum_keys, "meter_id").alias("lot"),
    )
    stratum_size = F.col("group_size")
    sample_size = F.least(
        stratum_size, F.greatest(F.ceil(stratum_size / one_in), F.lit(at_least))
    )
    return (
        ranking.with_rank(
            population,
            stratum_keys,
            F.shiftright("lot", 64 - SAMPLE_BUCKET_BITS),
            ["lot", "meter_id"],
        )
        .filter(F.col("rank") <= sample_size)
        .withColumn("weight", stratum_size / sample_size)
        .selectExpr(
            *stratum_keys,
            "rank AS draw_no",
            "meter_id",
            "group_size AS stratum_size",
            "weight",
        )
    )
