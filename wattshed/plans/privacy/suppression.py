"""Primary and complementary cell suppression across all reports that are published together.

Suppressing only the small cells leaves them open to differencing attacks: they can be recovered from
a total minus the other cells, or from a council minus its postcodes. Both cases use the same model.
Meters with the same class, councils and postcodes form a *piece*, and every aggregate is a sum of pieces.
A small cell is exactly recoverable if it is a linear combination of published aggregates.

Spark groups the meters into pieces and computes every aggregate from them. Most cells are provably linearly
independent of the others and are split out as separate pieces. The councils and postcodes still connected by a
piece or a sensitive value form a *block*. Blocks are linked only by totals, so each is solved independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.operators import cells, meters
from wattshed.operators.components import connected_components, relabel
from wattshed.operators.joins import join_null_safe
from wattshed.operators.withholding import (
    EXTREME,
    OFFERED,
    SECRET,
    SUBTOTAL,
    select_publishable,
)
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

PUBLISHED, WITHHELD = "published", "withheld"
REPORT_KEYS = ("measure", "the_month")
FIGURE_KEYS = ("layer", *REPORT_KEYS, "region_id", "customer_class")
CLASS_ROLLUP_SQL = "explode(array_distinct(array(customer_class, NULL)))"


def linked_report_suppression(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = cells.MIN_METERS,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return all four reports and their monthly totals, with values that risk disclosure set to null.

    A null region is the total over a layer's regions, and a null class is the total over classes.
    ``status`` is 'published' or 'withheld' and does not reveal the reason. Aggregates of fewer than
    ``threshold`` meters are sensitive, as is the difference between a council and a postcode when one
    contains the other and they differ by fewer than ``threshold`` meters. Other aggregates are suppressed
    if they would disclose a sensitive value, or are a sum of cells with the minimum or maximum meter count
    of a small cell. Large cells are published in preference to small ones, and cells in preference to totals.

    This only prevents exact recovery from these rows. It does not prevent narrowing a sensitive value
    to a range, or account for quarterly and yearly totals published elsewhere.
    """
    pieces = checkpoint(report_pieces(Tables(spark, source), period))
    separated = checkpoint(separate_independent_cells(pieces))
    sensitive = small_differences(
        pieces, block_figures(separated.withColumn("block", F.lit(0))), threshold
    )
    blocks = with_blocks(
        separated.unionByName(checkpoint(sensitive), allowMissingColumns=True)
    )
    partials = checkpoint(block_figures(blocks.filter("terms IS NULL")))
    figures = partials.groupBy(*FIGURE_KEYS).agg(
        total_kwh("kwh").alias("kwh"), F.sum("meter_count").alias("meter_count")
    )
    role = (
        F.when(F.col("region_id").isNull(), SUBTOTAL)
        .when(F.col("meter_count") >= threshold, OFFERED)
        .when(F.col("meter_count").isin(1, threshold - 1), EXTREME)
        .otherwise(SECRET)
    )
    sums = join_null_safe(
        partials.select(*FIGURE_KEYS, "block", "terms"), figures, FIGURE_KEYS
    ).withColumn("role", role)
    sums = sums.filter(
        (F.col("role") != SUBTOTAL) | (F.col("meter_count") >= threshold)
    )
    sensitive = blocks.filter("terms IS NOT NULL").select(
        *REPORT_KEYS, "block", "terms", F.lit(SECRET).alias("role")
    )
    published = select_publishable(
        sums.unionByName(sensitive, allowMissingColumns=True),
        group=REPORT_KEYS,
        preference=[
            F.col("customer_class").isNotNull(),
            F.desc("meter_count"),
            *FIGURE_KEYS,
        ],
    )
    status = F.when(F.col("meter_count").isNull(), WITHHELD).otherwise(PUBLISHED)
    release = join_null_safe(
        figures.select(*FIGURE_KEYS), published, FIGURE_KEYS, "left"
    )
    return release.select(*FIGURE_KEYS, status.alias("status"), "kwh", "meter_count")


def report_pieces(tables: Tables, period: Period) -> DataFrame:
    """Group meters into pieces: (measure, the_month, customer_class, places, kwh, meter_count, meters, piece).

    ``places`` lists the (layer, region_id, placements) of the piece's meters: usually one council and one postcode,
    none in a boundary gap, and more in an overlap or with several locations. ``meters`` counts each meter once.
    """
    layers = (tables.lga, tables.postcode)
    regions = (
        cells.append(
            shared.meter_regions(tables, layer).withColumn("layer", F.lit(layer.name))
            for layer in layers
        )
        .groupBy("meter_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(layer, region_id, placements))) AS places"
            )
        )
        .withColumn("placements", F.lit(1))
    )
    dimension = checkpoint(
        meters.meter_dimension(
            shared.billed_meters(tables, period), tables.tariff_classes, regions
        )
    )
    exporters = dimension.groupBy("meter_id", "places").agg(
        F.sum("copies").alias("copies")
    )
    monthly_export = shared.monthly_export(tables, period).withColumnRenamed(
        "solar_kwh_export", "kwh"
    )
    consumption = cells.consumption_entries(dimension).withColumn(
        "measure", F.lit("consumption")
    )
    solar = monthly_export.join(exporters, "meter_id").withColumn(
        "measure", F.lit("solar")
    )
    return (
        consumption.unionByName(solar, allowMissingColumns=True)
        .groupBy(*REPORT_KEYS, "customer_class", "places")
        .agg(
            total_kwh(F.expr("kwh * copies")).alias("kwh"),
            F.sum("copies").alias("meter_count"),
            F.count("*").alias("meters"),
        )
        .withColumn("piece", F.monotonically_increasing_id())
    )


def separate_independent_cells(pieces: DataFrame) -> DataFrame:
    """Split out independent cells so pieces connect fewer regions, preserving aggregates and linear dependencies.

    Cells are linearly dependent if a nontrivial combination of them cancels in every piece. A piece counted once in
    one council and once in one postcode forces opposite coefficients, so a cluster of cells connected by such pieces
    has coefficient t for its councils and -t for its postcodes. Any piece within the cluster with unequal weights in
    the two layers, as in a boundary gap or overlap, then forces t = 0, so that cluster's cells are independent.
    """
    keys = [*REPORT_KEYS, "customer_class"]
    cell_sql = "xxhash64(measure, the_month, customer_class, layer, region_id)"
    imbalance_sql = "aggregate(places, 0L, (sum, at) -> sum + if(at.layer = 'lga', at.placements, -at.placements))"
    exploded = pieces.selectExpr(
        "*", f"{imbalance_sql} = 0 AS is_balanced", "inline(places)"
    ).withColumn("cell", F.expr(cell_sql))
    edges = exploded.filter("is_balanced AND size(places) = 2").groupBy("piece")
    clusters = connected_components(
        edges.agg(F.min("cell").alias("a"), F.max("cell").alias("b"))
    )
    exploded = checkpoint(
        relabel(exploded.withColumnRenamed("cell", "cluster"), "cluster", clusters)
    )
    unbalanced = (
        exploded.filter("NOT is_balanced")
        .groupBy("piece")
        .agg(F.collect_set("cluster").alias("clusters"))
    )
    independent = (
        unbalanced.filter("size(clusters) = 1")
        .selectExpr("clusters[0] AS cluster", "true AS is_apart")
        .distinct()
    )
    totals = [
        F.expr(f"sum({name} * placements) AS {name}") for name in ("kwh", "meter_count")
    ]
    exploded = exploded.join(independent, "cluster", "left")
    independent_pieces = (
        exploded.filter("is_apart")
        .groupBy(
            *keys, F.expr("array(struct(layer, region_id, 1L AS placements)) AS places")
        )
        .agg(*totals, F.sum("meters").alias("meters"))
    )
    remaining_pieces = (
        exploded.filter("is_apart IS NULL")
        .groupBy(*keys, "kwh", "meter_count", "meters", "piece")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(layer, region_id, placements))) AS places"
            )
        )
    )
    return (
        remaining_pieces.drop("piece")
        .unionByName(independent_pieces)
        .withColumn("piece", F.monotonically_increasing_id())
    )


def with_blocks(pieces: DataFrame) -> DataFrame:
    """Add ``block``, the connected component of regions linked by shared pieces within one month and measure."""
    nodes_sql = "transform(places, place -> xxhash64(measure, the_month, place.layer, place.region_id))"
    blocks = connected_components(
        pieces.selectExpr(f"{nodes_sql}[0] AS a", f"explode({nodes_sql}) AS b")
    )
    return relabel(pieces.withColumn("block", F.expr(nodes_sql)[0]), "block", blocks)


def block_figures(pieces: DataFrame) -> DataFrame:
    """Roll up pieces into cells and per-block subtotals, with their kwh, meter_count, meters and ``terms``."""
    return (
        pieces.select("*", F.inline("places"))
        .withColumn("region_id", F.expr("explode(array(region_id, NULL))"))
        .withColumn("customer_class", F.expr(CLASS_ROLLUP_SQL))
        .groupBy(*FIGURE_KEYS, "block")
        .agg(
            total_kwh(F.expr("kwh * placements")).alias("kwh"),
            F.expr("sum(meter_count * placements) AS meter_count"),
            F.sum("meters").alias("meters"),
            F.expr("collect_list(struct(piece, placements AS weight)) AS terms"),
        )
    )


def small_differences(
    pieces: DataFrame, figures: DataFrame, threshold: int
) -> DataFrame:
    """Return places and terms of council minus postcode for nested pairs that differ by under ``threshold`` meters."""
    keys = [*REPORT_KEYS, "customer_class"]
    pairs = pieces.withColumn("customer_class", F.expr(CLASS_ROLLUP_SQL))
    for layer in ("lga", "postcode"):
        pairs = pairs.withColumn(
            layer,
            F.expr(
                f"explode(filter(places, place -> place.layer = '{layer}').region_id)"
            ),
        )
    pairs = pairs.groupBy(*keys, "lga", "postcode").agg(F.sum("meters").alias("common"))
    for layer in ("lga", "postcode"):
        large_cells = figures.filter(
            (F.col("layer") == layer) & (F.col("meter_count") >= threshold)
        )
        layer_cells = large_cells.selectExpr(
            *keys,
            f"region_id AS {layer}",
            f"meters AS {layer}_meters",
            f"terms AS {layer}_terms",
        )
        pairs = join_null_safe(pairs, layer_cells, [*keys, layer])
    structs = [
        f"struct('{layer}' AS layer, {layer} AS region_id, 1L AS placements)"
        for layer in ("lga", "postcode")
    ]
    negated_sql = "transform(postcode_terms, term -> struct(term.piece AS piece, -term.weight AS weight))"
    return (
        pairs.filter("common = least(lga_meters, postcode_meters)")
        .filter(F.expr("abs(lga_meters - postcode_meters)").between(1, threshold - 1))
        .selectExpr(
            *REPORT_KEYS,
            f"array({', '.join(structs)}) AS places",
            f"concat(lga_terms, {negated_sql}) AS terms",
        )
    )
