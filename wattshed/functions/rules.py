"""Ordered validation checks that label each row with its first failure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass.

    Name each check after its failure reason: ``first_failed_check(no_meter=col("meter_id").isNotNull())``.
    """
    return F.coalesce(
        *[
            F.when(condition, None).otherwise(reason)
            for reason, condition in checks.items()
        ]
    )
