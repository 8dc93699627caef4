"""Test hard-negative mining against brute-force scoring of every pair with Python integers."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from wattshed.llm import queries, statements
from wattshed.llm.cover_tree import (
    BASE,
    NO_SCORE,
    CoverTree,
    QueryBlock,
    WindowSearch,
    lift_to_unit_sphere,
)
from wattshed.llm.hard_negatives import mine_hard_negatives
from wattshed.llm.routing import RoutedIndex

VECTOR_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_triples(anchors, candidates, max_positives=5, max_negatives=10):
    def get_distinct_valid_rows(records):
        valid_rows = [
            row
            for row in records
            if None not in row
            and None not in row[2]
            and all(map(math.isfinite, row[2]))
        ]
        return {
            (vec_id, label, tuple(map(int, vector)))
            for vec_id, label, vector in valid_rows
        }

    triples, candidates = [], get_distinct_valid_rows(candidates)
    for anchor_id, anchor_label, anchor in get_distinct_valid_rows(anchors):
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label)
            for vec_id, label, vector in candidates
            if len(vector) == len(anchor)
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label != anchor_label
        ]
        for positive_id, positive_score in positives[:max_positives]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ][:max_negatives]
            triples += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(hard_negatives, start=1)
            ]
    return triples


def make_clustered_vectors(count, clusters, dimensions=12, seed=0):
    """Generate tightly clustered, integer-valued vectors with varying norms."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (clusters, dimensions)) * rng.uniform(
        0.6, 1.4, (clusters, 1)
    )
    return np.rint(
        centres[np.arange(count) % clusters] + rng.normal(0, 3, (count, dimensions))
    )


def table(vectors, labels=3):
    return [
        (vec_id, vec_id % labels, vector)
        for vec_id, vector in enumerate(np.array(vectors, float).tolist())
    ]


def collect_hard_negatives(spark, anchors, candidates, **options):
    input_dfs = (
        spark.createDataFrame(records, VECTOR_SCHEMA)
        for records in (anchors, candidates)
    )
    return rows(mine_hard_negatives(*input_dfs, **options))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(1500, 20)
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(1500), np.zeros(1500, int), vectors, 8).to_bytes()
    )
    assert (
        sorted(tree.ids) == list(range(1500))
        and (tree.vectors == vectors[tree.ids]).all()
    )
    assert (tree.ends - tree.leaf_starts).sum() == 1500
    points = lift_to_unit_sphere(tree.vectors.astype(float))
    for node, centre in enumerate(tree.centres):
        distances = np.linalg.norm(
            points[tree.starts[node] : tree.ends[node]] - points[centre], axis=1
        )
        assert (
            distances.max() - 1e-7
            <= tree.radii[node]
            <= BASE ** tree.levels[node] + 1e-12
        )
        children = range(*tree.first_children[node : node + 2])
        assert all(tree.levels[child] < tree.levels[node] for child in children)
        assert centre >= tree.leaf_starts[node] or tree.centres[children[0]] == centre
        for a, b in combinations(tree.centres[children], 2):
            assert math.dist(points[a], points[b]) > BASE ** (tree.levels[node] - 1)


def test_search_prunes_nodes_outside_score_window():
    vectors = make_clustered_vectors(6000, 60)
    ids = np.arange(6000)
    tree = CoverTree.build(ids, ids % 3, vectors, 32)
    num_scored = 0
    for query in vectors[:20]:
        scores = (vectors @ query).astype(int)
        low, high = np.quantile(scores, [0.1, 0.5]).astype(int)
        block = QueryBlock(
            np.array([-1]),
            np.array([0]),
            query[None],
            np.array([[low]]),
            np.array([[high]]),
        )
        search = WindowSearch(tree, block, 10, same_label=False, leaf_rows=32).run()
        expected = sorted(
            (-score, n)
            for n, score in enumerate(scores)
            if n % 3 and low <= score <= high
        )[:10]
        assert (
            NO_SCORE not in search.scores
            and list(zip(-search.scores[0, 0], search.ids[0, 0])) == expected
        )
        num_scored += search.computed
    assert num_scored < 0.25 * 20 * len(vectors)


def test_narrow_score_window_probes_few_cells(spark):
    vectors_df = spark.createDataFrame(
        table(make_clustered_vectors(3000, 30)),
        "row_no long, label long, vector array<double>",
    )
    routed_index = RoutedIndex.build(
        vectors_df, F.lit(1), 75, lambda shard: shard.select(["key"]), "key long"
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    windows = {
        "lows": F.array((squared_norm * 0.8).cast("long")),
        "highs": F.array((squared_norm * 0.9).cast("long")),
    }
    num_cells = routed_index.index.select("key").distinct().count()
    assert (
        num_cells >= 30
        and routed_index.visits(
            vectors_df.filter("row_no < 30").withColumns(windows)
        ).count()
        < 0.15 * 30 * num_cells
    )


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(900, 12),
        np.random.default_rng(1).integers(-2, 3, (900, 3)),
        np.vstack(
            [
                make_clustered_vectors(600, 600, 24),
                np.tile(make_clustered_vectors(1, 1, 24), (300, 1)),
            ]
        ),
    ],
    ids=["clusters", "ties and zeros", "a third are copies"],
)
def test_many_small_shards_and_blocks_match_brute_force(spark, vectors):
    candidates = table(vectors, labels=7)
    expected = brute_force_triples(candidates[::9], candidates)
    assert len(expected) > 1000
    assert_same_rows(
        collect_hard_negatives(
            spark, candidates[::9], candidates, shard_values=600, leaf_rows=8
        ),
        expected,
    )


def test_ignores_invalid_rows_and_deduplicates_input(spark):
    edge_case_rows = [
        (None, 0, [1.0, 1.0]),
        (50, None, [1.0, 1.0]),
        (51, 0, None),
        *[
            (52, 1, [1.0, invalid_value])
            for invalid_value in (None, math.nan, math.inf)
        ],
        *[(60 + i, i % 2, []) for i in range(4)],
        *[
            (70, 0, [2.0]),
            (71, 0, [5.0]),
            (72, 1, [2.0]),
            (73, 0, [-1.0]),
            (74, 1, [-1.0]),
        ],
        *[(3, 0, [9.0, 9.0]), (3, 1, [8.0, 1.0]), (80, 9, [3.0, 3.0])],
    ]
    candidates = (
        table(np.random.default_rng(2).integers(-9, 10, (40, 2))) * 2 + edge_case_rows
    )
    df = add_conflicting_columns(
        spark.createDataFrame(candidates, VECTOR_SCHEMA),
        "query",
        "window",
        "score",
        "vector",
        "rank",
    )
    result = mine_hard_negatives(
        df, df, positives=3, negatives=4, shard_values=40, leaf_rows=2
    )
    assert_same_rows(rows(result), brute_force_triples(candidates, candidates, 3, 4))
    assert (
        collect_hard_negatives(spark, candidates, [])
        == collect_hard_negatives(spark, [], [])
        == []
    )


def test_scores_are_exact_beyond_double_precision_and_long_overflow_raises(spark):
    large = 2.0**30 + 1
    candidates = table(
        [
            [large, 1],
            [large // 2, 3],
            [large, 2],
            [large // 2, 4],
            [-1e40, 0],
            [1e40, 0],
        ],
        labels=2,
    )
    expected = brute_force_triples(candidates[:1], candidates)
    assert len(expected) == 2
    assert_same_rows(
        collect_hard_negatives(spark, candidates[:1], candidates), expected
    )
    with pytest.raises(PySparkException, match="does not fit a long"):
        collect_hard_negatives(
            spark, candidates[:1], [*candidates, (6, 0, [2e40, 0.0])]
        )


def test_training_triples_match_reference_sql(spark, sample_dir, stated):
    result = queries.training_triples(
        queries.read_table(spark, sample_dir, "embeddings")
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    expected = stated(
        f"WITH labelled AS (FROM embeddings) FROM ({statements.TRAINING_TRIPLES_SQL})"
    )
    assert expected
    assert_same_rows(rows(result), expected)
