"""Tests comparing the generic operators with simple reference implementations on skewed data."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows
from tests.support.graphs import groups_of
from wattshed.operators import ranking
from wattshed.operators.components import connected_components
from wattshed.operators.joins import broadcast_if_small, join_salted


@pytest.fixture(scope="module")
def few(spark):
    return spark.createDataFrame(
        [(key, tag) for key in (None, 0, 1, 2, -5) for tag in "ab"],
        "key long, tag string",
    )


@pytest.fixture(scope="module")
def many(spark):
    """Return rows with a hot key, a hot null key, a hot key of duplicates, an unmatched hot key and unique keys."""
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 3 THEN 1 WHEN 4 THEN -9 ELSE id END AS key"
    return spark.range(12_000).selectExpr(key_expr, "if(id % 5 = 3, 0, id) AS value")


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_unsalted_join(few, many, how):
    assert rows(join_salted(few, many, ["key"], how)) == rows(
        few.join(many, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(few, many, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    joined_rows = (
        join_salted(few, many, ["key"]).select("key", F.spark_partition_id()).collect()
    )
    assert len({partition_id for key, partition_id in joined_rows if key == 0}) == 8
    assert len({partition_id for key, partition_id in joined_rows if key == 1}) == 8


@pytest.mark.parametrize("row_limit, broadcast", [(10, True), (9, False)])
def test_broadcasts_table_only_within_row_limit(
    few, many, settings, capsys, row_limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    many.join(broadcast_if_small(few, row_limit), "key").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_group_ranks_are_consecutive_across_buckets(spark):
    input_df = (
        spark.range(-500, 500).selectExpr("int(id % 3 = 0) AS key", "id").repartition(5)
    )
    ranked_df = ranking.with_rank(input_df, ["key"], F.floor(F.col("id") / 37), ["id"])
    groups = {
        key: [n for n in range(-500, 500) if (n % 3 == 0) == key] for key in (0, 1)
    }
    expected = [
        (key, n, len(group), rank)
        for key, group in groups.items()
        for rank, n in enumerate(group, 1)
    ]
    assert_same_rows(
        rows(ranked_df.select("key", "id", "group_size", "rank")), expected
    )


def test_quantiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(1000)],
        "mostly equal": [0.0] * 700 + [rng.random() for _ in range(300)],
        "pair": [1.0, 2.0],
        "single": [-3.5],
    }
    input_rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("only nulls", None)]
    quantiles = {"min": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "max": 1.0}
    input_df = spark.createDataFrame(input_rows, "key string, value double")
    probabilities = list(quantiles.values())
    expected = [
        (key, len(group), np.mean(group), *np.quantile(group, probabilities))
        for key, group in groups.items()
    ]
    assert_same_rows(
        rows(ranking.exact_quantiles(input_df, ["key"], "value", quantiles)), expected
    )


@pytest.mark.parametrize("links_per_batch", [7, 10_000])
def test_connected_components_match_reference_regardless_of_batch_size(
    spark, settings, links_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    rng = Random(2)
    path_edges = list(pairwise(range(400)))
    star_edges = [(-1, -leaf) for leaf in range(2, 200)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *random_edges[:9], (2**62, 2**62)]
    rng.shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups_of(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
