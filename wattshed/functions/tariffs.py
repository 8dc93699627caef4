"""Tariff code parsing and the priority order used to select a meter's tariff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tariff code is the ASCII alphanumeric prefix of a tariff block.
TARIFF_CODE_PATTERN = "^[a-zA-Z0-9]+"

# The customer classes that greenhouse-gas inventories report as sectors.
SECTORS = ("Residential", "Commercial", "Industrial")


def tariff_code(tariff_block: Column | str) -> Column:
    """Extract the code from a tariff block, such as ``RT20`` from ``RT20_PK``; null if it has no code prefix."""
    return F.regexp_substr(tariff_block, F.lit(TARIFF_CODE_PATTERN))


def tariff_priority(end_date: str, code: str) -> Column:
    """Build a struct sort key whose minimum selects a meter's tariff; null if the end date is null.

    Keys sort by latest end date, then lowest code, with null codes last. Unlike ranking a meter's rows
    in a window, taking a minimum supports partial aggregation, both map-side and across batches.
    """
    sort_key = f"struct(-unix_date({end_date}) AS age, {code} IS NULL AS uncoded, {code} AS tariff)"
    return F.expr(f"if({end_date} IS NULL, NULL, {sort_key})")
