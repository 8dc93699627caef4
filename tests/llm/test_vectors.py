"""Tests for embedding near-duplicate detection and top-k search, checked against all-pairs inner products."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from tests.support.graphs import groups_of
from wattshed.llm.embedding_dedup import find_near_duplicates, assign_cells
from wattshed.llm.metric_search import (
    MTreeSearch,
    build_tree,
    quantise,
    top_k_inner_products,
)
from wattshed.llm.queries import embedding_groups, top_inner_products
from wattshed.llm.routing import RoutedIndex
from wattshed.llm.statements import TOP_INNER_PRODUCTS_SQL

NAN, INFINITY = float("nan"), float("inf")
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


@pytest.fixture
def embeddings(spark):
    return lambda rows: spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("noise", [0.05, 0.2])
def test_skewed_cluster_split_into_blocks_matches_brute_force(embeddings, noise):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[
        np.append(np.zeros(200, int), rng.integers(40, size=300))
    ] + rng.normal(0, noise, (500, 16))
    vectors = np.vstack([vectors, vectors[[0] * 30 + [300] * 3]])
    labels = np.append(rng.integers(2, size=500), [0] * 33)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = {
        member: min(group)
        for group in groups_of(zip(*np.nonzero(np.triu(adjacency))))
        for member in group
    }
    df = embeddings(
        [
            (n, vector.tolist(), int(label))
            for n, (vector, label) in enumerate(zip(vectors, labels))
        ]
    )
    # Each vector is assigned to four of six cells, so any two vectors share at least two cells.
    result = find_near_duplicates(
        df, within=F.col("label"), cell_rows=100, block_rows=48
    ).select(*RESULT_COLUMNS)
    assert rows(result) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_recalls_pairs_just_above_threshold_and_none_below(embeddings):
    rng = np.random.default_rng(1)
    anchors = unit(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = unit(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) < 2000, 0.93 + 1e-9, 0.93 - 1e-9)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = find_near_duplicates(
        embeddings([(n, v.tolist(), 0) for n, v in enumerate(vectors)]), cell_rows=32
    )
    link_counts = np.array(
        [row[1] for row in rows(result.select(*RESULT_COLUMNS))[:3000]]
    )
    assert (
        link_counts[:2000].mean() >= 0.97
        and link_counts.max() == 1
        and not link_counts[2000:].any()
    )


@pytest.mark.parametrize(
    "centres, recall", [(16, 0.97), (6, 0.9)], ids=["two levels", "three levels"]
)
def test_hierarchical_clustering_bounds_cell_size(embeddings, centres, recall):
    rng = np.random.default_rng(3)
    anchors = unit(rng.normal(size=(4000, 64)))
    orthogonal = rng.normal(size=(4000, 64))
    orthogonal = unit(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([anchors, 0.93 * anchors + np.sqrt(1 - 0.93**2) * orthogonal])
    points_df = embeddings(
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    ).toDF("node", "vector", "scope")
    # A single fit is limited to `centres` centroids, but 125 are needed.
    assigned_df = assign_cells(
        points_df, cell_rows=64, probes=4, fit_values=centres * 32 * 64, threshold=0.93
    )
    cells = dict(assigned_df.select("node", "cells").collect())
    cell_sizes = Counter(node_cells[0] for node_cells in cells.values())
    assert (
        len(cells) == 8000
        and len(cell_sizes) >= 125
        and max(cell_sizes.values()) <= 3 * 64
    )
    assert (
        np.mean([bool(set(cells[n]) & set(cells[n + 4000])) for n in range(4000)])
        >= recall
    )


@pytest.mark.parametrize("fit_values", [1 << 24, 1 << 14])
def test_finds_all_links_in_large_near_duplicate_cluster(embeddings, fit_values):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            rng.normal(size=64) + rng.normal(0, 0.1, (2000, 64)),
            rng.normal(size=(4000, 64)),
        ]
    )
    df = embeddings([(n, vector.tolist(), 0) for n, vector in enumerate(vectors)])
    result = find_near_duplicates(
        df, cell_rows=32, fit_values=fit_values, block_rows=100
    ).select(*RESULT_COLUMNS)
    assert rows(result) == [
        (n, 1999, 0, n == 0) if n < 2000 else (n, 0, n, True) for n in range(6000)
    ]


def test_counts_each_link_once_with_fewer_child_cells_than_probes(embeddings):
    vectors = np.random.default_rng(4).normal(size=(300, 3))
    link_counts = (unit(vectors) @ unit(vectors).T >= 0.93).sum(axis=1) - 1
    df = embeddings([(n, vector.tolist(), 0) for n, vector in enumerate(vectors)])
    result = find_near_duplicates(df, cell_rows=100, probes=8, fit_values=1)
    assert rows(result.select("vec_id", "n_links")) == list(enumerate(link_counts))


def test_invalid_or_incomparable_vectors_have_no_links(embeddings):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INFINITY, 1.0]]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        (31, [1e-200, 1e-200], 1),
    ]
    df = add_conflicting_columns(
        embeddings([*isolated_rows, *linked_rows, (None, [1.0, 1.0], 1)]),
        "kept",
        "content",
        "links",
        "component",
    )
    expected = [(None, 0, None, True), *((n, 0, n, True) for n, *_ in isolated_rows)]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert (
        rows(find_near_duplicates(df, within=F.col("label")).select(*RESULT_COLUMNS))
        == expected
    )


def test_empty_input_returns_no_rows(embeddings):
    assert find_near_duplicates(embeddings([])).count() == 0
    assert (
        top_k_inner_products(embeddings([(1, [1.0], 0)]), embeddings([]), 3).count()
        == 0
    )
    assert (
        top_k_inner_products(embeddings([]), embeddings([(1, [1.0], 0)]), 3).count()
        == 0
    )


def brute_force_top_products(queries, vectors, k):
    for query_id, query in queries:
        candidates = [
            (n, vector)
            for n, vector in vectors
            if n != query_id and len(vector) == len(query)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("largest", [2, 10**9])
def test_search_is_exact_with_ties_duplicates_and_mixed_norms(spark, largest):
    rng = np.random.default_rng(largest)
    random_vectors = rng.integers(-largest, largest + 1, (600, 4)) // rng.choice(
        [1, 1, 7], (600, 1)
    )
    vectors = list(
        zip(
            rng.permutation(900).tolist(),
            random_vectors.tolist()
            + [random_vectors[0].tolist()] * 297
            + [[0] * 4] * 3,
        )
    )
    vectors += [
        vectors[1],
        vectors[1],
        (1000, [1, 2]),
        (1001, [3, 4]),
        (1002, []),
        (1003, []),
        (1004, [5]),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id long, embedding array<long>"),
        "score",
        "vector",
    )
    queries = {(n, tuple(vector)) for n, vector in vectors if n % 2 == 0}
    result = top_k_inner_products(
        df.filter("vec_id % 2 = 0"),
        df,
        5,
        shard_rows=250,
        query_rows=200,
        page_entries=6,
    )
    assert_same_rows(rows(result), list(brute_force_top_products(queries, vectors, 5)))


def test_search_excludes_invalid_vectors(embeddings):
    invalid_vectors = [None, [1.0, None], [NAN, 1.0], [-INFINITY, 1.0]]
    df = embeddings(
        [
            *(
                (n, v, 0)
                for n, v in enumerate([[0.5, -0.001], [1.0, 1.0], *invalid_vectors])
            ),
            (None, [1.0, 1.0], 0),
        ]
    )
    df = df.withColumn("embedding", quantise(F.col("embedding"), 256))
    assert rows(top_k_inner_products(df, df, 5)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]


def test_large_magnitude_queries_and_candidates_are_ranked_exactly(spark):
    random_vectors = np.random.default_rng(0).integers(-9, 10, (30, 3)).tolist()
    vectors = list(
        enumerate(
            [*random_vectors, [2**58 + 1, 0, 1], [0, 2**31, -1], [-(2**59), 1, 0]]
        )
    )
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<long>")
    result = top_k_inner_products(df, df, 5, shard_rows=16, query_rows=8)
    assert_same_rows(rows(result), list(brute_force_top_products(vectors, vectors, 5)))


def test_long_overflow_raises_only_for_returned_scores(embeddings):
    vectors = [[0.0, 1.0], [1.0, 1.0], [1e30, 2.0], [1e7, 0.0]]
    df = embeddings([(n, vector, 0) for n, vector in enumerate(vectors)])
    df = df.withColumn("embedding", quantise(F.col("embedding"), 256))
    assert df.filter("vec_id = 2").first().embedding == [int(1e30) * 256, 512]
    assert rows(top_k_inner_products(df.filter("vec_id = 0"), df, 5)) == [
        (0, 1, 2, 2**17),
        (0, 2, 1, 2**16),
        (0, 3, 3, 0),
    ]
    with pytest.raises(
        SparkRuntimeException, match="query 1 and vector 2 does not fit a long"
    ):
        top_k_inner_products(df.filter("vec_id = 1"), df, 1).collect()


def test_stored_distances_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = 1000 * unit(rng.normal(size=(60, 24)))
    vectors = np.rint(
        centroids[rng.integers(60, size=8000)] + rng.normal(0, 8, (8000, 24))
    ).astype(np.int64)
    pages, norm_bound = build_tree(np.arange(8000), vectors, 64)
    search = MTreeSearch(vectors[:200], None, 5, norm_bound)
    search.run(pages)
    assert (search.scores == -np.sort(-vectors[:200] @ vectors.T)[:, :5]).all()
    assert (
        max(len(page.ids) for page in pages) <= 64
        and search.computed < 0.15 * 200 * 8000
    )


def test_search_prunes_shards_and_breaks_ties_exactly_on_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    visit_dfs = []
    original_visits = RoutedIndex.visits
    centroids = np.rint(300 * unit(rng.normal(size=(40, 16))))
    vectors = (centroids[np.arange(4000) % 40] + rng.integers(0, 2, (4000, 16))).astype(
        int
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<long>"
    )
    monkeypatch.setattr(
        RoutedIndex,
        "visits",
        lambda *args, **kwargs: visit_dfs.append(original_visits(*args, **kwargs))
        or visit_dfs[-1],
    )
    result = rows(
        top_k_inner_products(
            df.filter("vec_id < 100"), df, 5, skip_own_id=False, shard_rows=80
        )
    )
    scores = vectors[:100] @ vectors.T
    top_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert result == [
        (query, rank + 1, n, scores[query, n])
        for (query, rank), n in np.ndenumerate(top_ids)
    ]
    assert visit_dfs[-1].count() < 100 * 2


def test_search_query_matches_reference_sql(spark, sample_dir, stated):
    assert_same_rows(
        rows(top_inner_products(spark, sample_dir)), stated(TOP_INNER_PRODUCTS_SQL)
    )


def test_grouping_query_returns_every_vector(spark, sample_dir, stated):
    result = embedding_groups(spark, sample_dir)
    assert result.dtypes == list(
        zip(RESULT_COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    )
    assert_same_rows(
        rows(result.select("vec_id")), stated("SELECT vec_id FROM embeddings")
    )


def test_grouping_query_matches_brute_force_near_threshold_and_across_labels(
    spark, embeddings, tmp_path
):
    rng = np.random.default_rng(6)
    vectors = unit(rng.normal(size=(30, 32)))[np.arange(240) % 30] + rng.normal(
        0, 0.048, (240, 32)
    )
    labels = rng.integers(3, size=240)
    cosines = unit(vectors) @ unit(vectors).T
    assert ((0.92 < cosines) & (cosines < 0.93)).any() and (
        (0.93 < cosines) & (cosines < 0.94)
    ).any()
    adjacency = (cosines >= 0.93) & (labels[:, None] == labels) & (labels > 0) | np.eye(
        240, dtype=bool
    )
    component_ids = {
        member: min(group)
        for group in groups_of(zip(*np.nonzero(adjacency)))
        for member in group
    }
    df = embeddings(
        [
            (n, vector.tolist(), int(labels[n]) or None)
            for n, vector in enumerate(vectors)
        ]
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(240)
    ]
    assert rows(embedding_groups(spark, str(tmp_path))) == expected
