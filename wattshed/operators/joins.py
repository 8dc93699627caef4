"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000
# Maximum number of keys to salt. Each gets one salt per ROWS_PER_SALT rows, up to MAX_SALTS.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 32
MAX_SALTS = 4_096


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it has at most ``row_limit`` rows.

    The size check stops reading at the limit. A larger table is returned unchanged for a shuffle join.
    """
    return F.broadcast(df) if df.offset(row_limit).isEmpty() else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    repeats: bool = True,
) -> DataFrame:
    """Join ``left``, which has a small, bounded number of rows per key, to a possibly skewed ``right``.

    The hottest keys in ``right`` are salted by row hash, which is deterministic across task retries,
    and ``left`` is replicated to each salt. Every other key is joined normally and accounts for at most
    ``1 / MAX_HOT_KEYS`` of the rows. The hot key list is bounded in size, so it is broadcast.
    ``how`` must be "inner", "left" or "right".

    Duplicate rows would hash to the same salt, so they are collapsed into counts, joined in batches and
    expanded afterwards. This costs a shuffle; pass ``repeats=False`` to skip it if ``right`` has no duplicates.
    """
    if how != "right":
        right = right.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    hot_keys = F.broadcast(
        right.groupBy(*keys)
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"int(least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS})) AS _salts"
        )
    )
    salted_left = join_null_safe(left, hot_keys, keys, "left").selectExpr(
        "*", "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt"
    )
    deduplicated = (
        right.groupBy(*right.columns).agg(F.count("*").alias("_copies"))
        if repeats
        else right
    )
    batches = join_null_safe(deduplicated, hot_keys, keys, "left").withColumn(
        "_lot", F.lit(0)
    )
    if repeats:
        num_batches = "least(_copies, nvl(_salts, 1))"
        batches = batches.withColumn(
            "_lot", F.expr(f"explode(sequence(0, {num_batches} - 1))")
        )
        batches = batches.withColumn(
            "_copies", F.expr(f"(_copies + _lot) div {num_batches}")
        )
    salt = f"nvl(int(pmod(hash({', '.join(right.columns)}) + bigint(_lot), _salts)), 0)"
    salted_right = batches.selectExpr(
        *deduplicated.columns, f"{salt} AS _salt", "true AS _matched"
    )
    # A hot key always has a match on the right, so its unmatched replicas come from unused salts and are dropped.
    joined = salted_left.join(salted_right, [*keys, "_salt"], how).filter(
        "_matched OR _salts IS NULL"
    )
    if repeats:
        joined = joined.withColumn(
            "_copies", F.expr("explode_outer(sequence(1, _copies))")
        )
    return joined.drop("_salt", "_salts", "_matched", "_copies")
