"""Annual inputs to each council's greenhouse gas inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.functions.tariffs import SECTORS
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.storage.csv_reports import CSV_OPTIONS
from wattshed.storage.tables import folder_name
from wattshed.workspace import checkpoint, new_scratch_path


def council_annual_inventory(
    spark: SparkSession,
    source: Source,
    *,
    kg_co2e_per_kwh: float = 0.8,
    period: Period = REPORTING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute consumption by sector, solar export and emissions per council, and write CSV partitioned by council.

    Solar export does not offset emissions. Each partition holds only one council's data, so it can be shared as is.
    """
    tables = Tables(spark, source)
    monthly_export = shared.monthly_export(tables, period)
    export_totals = monthly_export.groupBy("meter_id").agg(
        total_kwh("solar_kwh_export").alias("exported")
    )
    usage_kwh = F.col("kwh") * F.col("copies")
    sector = F.col("customer_class")
    inventory = checkpoint(
        shared.meter_dimension_with_usage(tables, tables.lga, period)
        .join(export_totals, "meter_id", "left")
        .filter(
            "exported IS NOT NULL OR (customer_class IS NOT NULL AND size(months) > 0)"
        )
        .groupBy("region_id")
        .agg(
            *[
                total_kwh(F.when(sector == name, usage_kwh)).alias(
                    f"{name.lower()}_kwh"
                )
                for name in SECTORS
            ],
            total_kwh(F.when(~sector.isin(*SECTORS), usage_kwh)).alias("other_kwh"),
            total_kwh(F.when(sector.isNotNull(), usage_kwh)).alias("total_kwh"),
            total_kwh(F.col("exported") * F.col("copies")).alias("solar_kwh_export"),
        )
        .withColumn(
            "tonnes_co2e", F.col("total_kwh").cast("double") * kg_co2e_per_kwh / 1000
        )
    )
    path = f"{output_dir or new_scratch_path(spark, 'inventory')}/council_inventory_{period.stamp}"
    writer = inventory.withColumn(
        "council", folder_name("region_id")
    ).write.partitionBy("council")
    writer.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    ).csv(path)
    return inventory
