"""Enrich meters with their customer class, location and regions.

Nothing is deduplicated silently. Duplicate tariff entries, multiple current locations or overlapping
regions cause a meter to be counted more than once, and the audits report these cases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.containment import locate
from wattshed.operators.joins import broadcast_if_small, join_null_safe, join_salted

# SCD Type 2 markers for current and superseded versions in the location register.
OPEN_ENDED = date(9999, 12, 31)
CURRENT_FLAG = "Y"
SUPERSEDED_FLAG = "N"
# Register update types: MOVE assigns a meter a location and RETIRE expires it.
MOVE = "MOVE"
RETIRE = "RETIRE"


def is_open() -> Column:
    """Return a predicate for open-ended location versions."""
    return F.col("expires_on") == OPEN_ENDED


def is_flagged() -> Column:
    """Return a predicate for location versions flagged as current."""
    return F.col("current_flag") == CURRENT_FLAG


def is_current() -> Column:
    """Return a predicate for location versions that are both open-ended and flagged as current."""
    return is_open() & is_flagged()


def current_locations(locations: DataFrame) -> DataFrame:
    """Return the distinct (meter_id, lat, lon) of current versions, including nulls and NaN."""
    return locations.filter(is_current()).select("meter_id", "lat", "lon").distinct()


def meter_points(locations: DataFrame) -> DataFrame:
    """Return current meter locations. Null meter IDs never match in a join, so they are filtered out early."""
    return current_locations(locations.filter(F.col("meter_id").isNotNull()))


def with_substation(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each fact row to every distinct ``substation_id`` that currently supplies its meter."""
    meter_substations = (
        locations.filter(is_current())
        .select("meter_id", "substation_id")
        .dropna()
        .distinct()
    )
    return join_salted(facts, meter_substations, ["meter_id"], repeats=False)


def with_class(meters: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join meters to ``classes`` on tariff, giving one row per match, or one with nulls if unmatched.

    The join is null-safe, so a null tariff matches a null tariff in ``classes``.
    """
    return join_null_safe(meters, broadcast_if_small(classes), ["tariff"], "left")


def with_location(meters: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join meters to their current (lat, lon), giving one row per location, or one with nulls if unmatched."""
    return join_salted(
        meters, meter_points(locations), ["meter_id"], "left", repeats=False
    )


def standing_data(
    tariffs: DataFrame, classes: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return (meter_id, customer_class, lat, lon) for every combination of a meter's classes and locations."""
    return with_location(with_class(tariffs, classes), locations).select(
        "meter_id", "customer_class", "lat", "lon"
    )


def meter_regions(locations: DataFrame, features: DataFrame) -> DataFrame:
    """Return (meter_id, region_id, placements) for each non-null region that currently contains a meter.

    ``placements`` counts the matching (point, feature) pairs for that meter and region.
    The result has at most one row per meter and region, however many points the meter has.
    """
    matches = locate(
        meter_points(locations), features.dropna(subset="region_id"), "inner"
    )
    return matches.groupBy("meter_id", "region_id").agg(
        F.count("*").alias("placements")
    )


def class_weights(classes: DataFrame) -> DataFrame:
    """Return each distinct (tariff, customer_class) with its row count as ``class_rows``."""
    return classes.groupBy("tariff", "customer_class").agg(
        F.count("*").alias("class_rows")
    )


def meter_dimension(
    meters: DataFrame, classes: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Expand rows with a meter_id and a tariff to one row per ``customer_class`` and ``region_id``.

    ``copies`` is the row's weight in reports: the number of combinations of class entry, point and
    containing feature. Using weights instead of duplicate rows limits downstream join fan-out to
    classes times regions. Meters missing from ``regions`` are dropped unless ``how`` is "left".
    Meters without a class are kept because the solar report does not need one.
    """
    return (
        with_class(meters, class_weights(classes))
        .join(regions, "meter_id", how)
        .withColumn(
            "copies",
            F.coalesce("class_rows", F.lit(1)) * F.coalesce("placements", F.lit(1)),
        )
        .drop("tariff", "class_rows", "placements")
    )
