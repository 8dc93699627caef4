"""Energy arithmetic. Energy is stored as an exact decimal, so sums don't depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

KWH = DecimalType(28, 3)


def kwh_or_zero(kwh: Column | str) -> Column:
    """Cast energy to the decimal type used in reports, replacing null with 0."""
    return F.coalesce(kwh, F.lit(0)).cast(KWH)


def total_kwh(kwh: Column | str) -> Column:
    """Sum the energy in a group, returning 0 if all values are null."""
    return kwh_or_zero(F.sum(kwh))


def wh_to_kwh(wh: Column) -> Column:
    """Convert integer watt-hours to kilowatt-hours without loss of precision."""
    return (wh.cast("decimal(20,0)") * Decimal("0.001")).cast(KWH)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
