"""Hard negative mining for contrastive training: find rows with other labels that score somewhat below a positive.

Each shard of candidates is indexed as a cover tree, and ``routing`` sends each anchor to the relevant trees.
The trees are searched twice: first for the anchor's positives, then for the top-scoring rows within the score
window derived from each positive. Rows above the window are skipped, as they are likely mislabelled positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import to_matrix
from wattshed.llm.cover_tree import NO_SCORE, CoverTree, QueryBlock, WindowSearch
from wattshed.llm.frames import is_finite
from wattshed.llm.routing import MAX_SCORE, RoutedIndex, window_matrices
from wattshed.operators.ranking import top_n_per_group
from wattshed.workspace import checkpoint

# Vector components must stay below this magnitude so that squared norms cannot overflow a double.
MAX_COMPONENT = 1e100
TREE_SCHEMA = "key long, shard long, tree binary"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    shard_values: int = 1 << 19,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) using exact search.

    Both inputs need ``vec_id``, an integer ``label`` and an integer-valued ``embedding``; other columns are ignored.
    Candidates are scored by inner product with the anchor, and ordered by descending score, then ascending id.
    Each anchor gets the top ``positives`` candidates with the same label and a different id. Each positive gets the
    top ``negatives`` candidates with other labels whose score is within the inclusive ``percent`` range of its own,
    numbered by ``rank``. If fewer qualify, all are returned, so a positive with a negative score produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Only vectors of the same
    dimension are compared, and empty input returns an empty result. Identical rows are deduplicated; distinct rows
    with the same id are kept. Raises an error if an output score overflows a long or a component's magnitude
    reaches 1e100. ``shard_values`` limits the number of vector components per tree or block of anchors. Neither it
    nor ``leaf_rows`` affects the result.
    """
    if (
        min(positives, negatives, shard_values, leaf_rows) < 1
        or not 0 <= percent[0] < percent[1] <= 100
    ):
        raise ValueError(
            "counts and sizes must be positive, and the percentages must rise within 0 to 100"
        )
    vectors = _prepare_vectors(candidates, "row_no")
    weight = F.size("vector").cast("long") + 1
    index = RoutedIndex.build(
        vectors,
        weight,
        shard_values,
        lambda shard: _build_shard_tree(shard, leaf_rows),
        TREE_SCHEMA,
    )

    def search_top_k(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        matches = index.search(
            queries,
            k,
            weight,
            shard_values,
            lambda block, tree: _search_tree(block, tree, k, same_label, leaf_rows),
        )
        return top_n_per_group(
            matches, ["query", "window"], [F.desc("score"), F.asc("id")], k
        )

    queries = _prepare_vectors(anchors, "query")
    unbounded_queries = queries.withColumns(
        {"lows": F.lit([-MAX_SCORE]), "highs": F.lit([MAX_SCORE])}
    )
    positive_matches = checkpoint(
        search_top_k(unbounded_queries, positives, same_label=True).selectExpr(
            "query",
            "rank_no - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    score_windows = (
        positive_matches.filter("positive_score >= 0")
        .groupBy("query")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("window", *_score_bounds(*percent)))
            ).alias("windows")
        )
        .selectExpr("query", "windows.low AS lows", "windows.high AS highs")
    )
    negative_matches = search_top_k(
        checkpoint(queries.join(score_windows, "query")), negatives, same_label=False
    )
    error_msg = F.format_string(
        "the score of anchor %d and vector %d does not fit a long",
        "anchor_id",
        "positive_id",
    )
    positive_score = F.coalesce(
        F.nullif("positive_score", F.lit(MAX_SCORE)), F.raise_error(error_msg)
    )
    anchor_positives = positive_matches.join(
        queries.selectExpr("query", "id AS anchor_id"), "query"
    )
    return negative_matches.join(anchor_positives, ["query", "window"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank_no").alias("rank"),
        F.col("id").alias("negative_id"),
        positive_score.alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _prepare_vectors(df: DataFrame, row_id_col: str) -> DataFrame:
    """Validate, deduplicate and checkpoint (id, label, vector) rows, adding a unique id in ``row_id_col``."""
    typed_df = df.selectExpr(
        "bigint(vec_id) id",
        "bigint(label) label",
        "CAST(embedding AS array<double>) vector",
    )
    is_too_large = F.exists(
        "vector", lambda value: is_finite(value) & (F.abs(value) >= MAX_COMPONENT)
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("vector", is_finite)
    )
    range_error = F.raise_error(
        F.format_string("vector %d has a component too large to index", "id")
    )
    valid_df = typed_df.filter(
        F.when(is_valid & is_too_large, range_error).otherwise(is_valid)
    ).distinct()
    return checkpoint(valid_df.withColumn(row_id_col, F.monotonically_increasing_id()))


def _score_bounds(low_percent: int, high_percent: int) -> list[Column]:
    """Return inclusive integer bounds at these percentages of the positive's score, uncapped if it is saturated."""
    score = F.col("positive_score").cast("decimal(19, 0)")
    high = F.when(score < MAX_SCORE, F.floor(score * high_percent / 100)).otherwise(
        score
    )
    return [
        F.ceil(score * low_percent / 100).cast("long").alias("low"),
        high.cast("long").alias("high"),
    ]


def _build_shard_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    tree = CoverTree.build(
        shard["id"].to_numpy(),
        shard["label"].to_numpy(),
        to_matrix(shard["vector"]),
        leaf_rows,
    )
    return (
        shard.select(["key", "shard"])
        .slice(0, 1)
        .append_column("tree", pa.array([tree.to_bytes()]))
    )


def _search_tree(
    block: pa.Table, tree: pa.Table, k: int, same_label: bool, leaf_rows: int
) -> pa.Table:
    windows = window_matrices(block["lows"], block["highs"])
    queries = QueryBlock(
        block["id"].to_numpy(),
        block["label"].to_numpy(),
        to_matrix(block["vector"]),
        *windows,
    )
    search = WindowSearch(
        CoverTree.from_bytes(tree["tree"][0].as_py()), queries, k, same_label, leaf_rows
    ).run()
    match_idx = query_idx, window_idx, _ = np.nonzero(search.scores != NO_SCORE)
    columns = {
        "window": window_idx,
        "id": search.ids[match_idx],
        "score": search.scores[match_idx],
    }
    return pa.table({"query": block["query"].take(query_idx)} | columns)
