"""Tests that range-partitioned aggregation matches a plain groupBy and keeps partition sizes bounded."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows
from wattshed.operators import grouping


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)


@pytest.mark.parametrize("count", [0, 1, 9_000])
def test_matches_group_by_for_null_duplicate_and_hot_keys(spark, count):
    key_exprs = (
        "if(id % 3 = 0, NULL, id % 7) AS a",
        "if(id % 2 = 0, NULL, id % 1000) AS b",
    )
    facts_df = spark.range(count).selectExpr("id", *key_exprs)
    agg_exprs = [F.count("*"), F.sum("id")]
    grouped_df = grouping.aggregate_in_ranges(facts_df, ["a", "b"], *agg_exprs)
    assert_same_rows(rows(grouped_df), rows(facts_df.groupBy("a", "b").agg(*agg_exprs)))


@pytest.mark.parametrize("count", [5_000, 25_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, count):
    grouped_df = grouping.aggregate_in_ranges(
        spark.range(count, numPartitions=1), ["id"], F.count("*")
    )
    partition_sizes = [
        size for _, size in grouped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 1_000
