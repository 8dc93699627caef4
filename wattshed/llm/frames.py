"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from wattshed.operators.components import connected_components
from wattshed.operators.joins import broadcast_if_small
from wattshed.operators.ranking import with_rank
from wattshed.workspace import checkpoint


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()],
    )


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and add the result columns, overwriting any with the same name."""
    columns = [
        result_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.fieldNames()
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in result_cols.items()]
    )


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash, for use as a deduplication key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def is_finite(number: Column) -> Column:
    """Return whether a double is not null, infinite or NaN."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_sample_candidate(
    row_hash: Column, sample_size: Column | int, n_rows: Column
) -> Column:
    """Return whether a 64-bit hash could plausibly be among the ``sample_size`` smallest of ``n_rows`` hashes.

    The cutoff is probabilistic, with a wide safety margin. Use it as a prefilter so that the sort that
    selects the sample processes only a few times the sample size.
    """
    return row_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / n_rows


def with_cumulative_offset(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``start``, the cumulative weight of the group's preceding rows, and ``group_size``, its total weight.

    Rows are range-partitioned, so groups of any size are distributed evenly. Keys must not be null.
    """
    ranked = with_rank(
        df.repartitionByRange(*keys, *order_by),
        keys,
        F.spark_partition_id(),
        order_by,
        weight,
    )
    return ranked.withColumn("start", F.col("rank") - weight).drop("rank")


def block_counts(df: DataFrame, weight: Column, max_weight: int) -> DataFrame:
    """Return (key, blocks), the number of salt buckets for each key whose total weight exceeds ``max_weight``."""
    salt_counts = (
        df.groupBy("key")
        .agg(F.ceil(F.sum(weight) / max_weight).alias("blocks"))
        .where("blocks > 1")
    )
    return broadcast_if_small(checkpoint(salt_counts))


def salt_rows(
    df: DataFrame, salt_counts: DataFrame, salt_col: str, hash_col: str
) -> DataFrame:
    """Add ``salt_col``, assigning each row to one of its key's salt buckets by hashing ``hash_col``."""
    salt = F.pmod(F.xxhash64(hash_col), F.coalesce("blocks", F.lit(1)))
    return df.join(salt_counts, "key", "left").withColumn(salt_col, salt).drop("blocks")


def replicate_across_salts(
    df: DataFrame, salt_counts: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row to every salt bucket of its key, with the salt value in ``salt_col``."""
    salts = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    return (
        df.join(salt_counts, "key", "left")
        .withColumn(salt_col, F.explode(salts))
        .drop("blocks")
    )


def tiles(
    left: DataFrame, right: DataFrame, weight: Column, max_weight: int, hash_col: str
) -> PandasCogroupedOps:
    """Salt and cogroup both sides on ``key``, producing one tile per pair of left and right blocks.

    Block weight is capped at roughly ``max_weight``, so a hot key is split into many small tiles. Each pair
    of left and right rows with the same key appears in exactly one tile.
    """
    left_counts = block_counts(left, weight, max_weight)
    right_counts = (
        left_counts if right is left else block_counts(right, weight, max_weight)
    )
    left = replicate_across_salts(
        salt_rows(left, left_counts, "left_block", hash_col),
        right_counts,
        "right_block",
    )
    right = replicate_across_salts(
        salt_rows(right, right_counts, "right_block", hash_col),
        left_counts,
        "left_block",
    )
    return cogroup_by_keys(left, right, "key", "left_block", "right_block")


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, re-aliasing their columns to avoid ambiguous references when they share lineage."""
    left, right = (
        df.select(*[F.col(name).alias(name) for name in df.columns])
        for df in (left, right)
    )
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the edges (a, b), labelling each component with its smallest node id."""
    labels = checkpoint(connected_components(edges.where("a <> b")))
    # Checkpointing this side lets adaptive query execution split the skewed join partition of a very large component.
    min_nodes = checkpoint(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    joined = labels.join(broadcast_if_small(min_nodes), "component")
    return joined.select("node", F.col("smallest").alias("component"))
