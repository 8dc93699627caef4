"""Near-duplicate detection for embeddings, partitioned into cells by spherical k-means.

Only vectors that share a cell are compared (Abbas et al., "SemDeDup", 2023). Each vector is assigned
to several nearby cells to catch pairs on a cell boundary, and each pair is counted only in its
lowest-numbered shared cell. Identical vectors are deduplicated first. Large cells are compared block
by block, and each comparison returns link counts and a spanning forest rather than every pair.

A single fit supports a limited number of centroids. When more cells are needed, tasks subdivide each
cell with hierarchical k-means, so cell size stays roughly constant as the dataset grows.

A cell's *core* is the set of vectors within half the threshold angle of its centroid. By the triangle
inequality they are all linked, so a large cluster of near-duplicates needs no pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    flatten_lists,
    to_list_column,
    to_matrix,
    owners,
    concat_ranges,
    component_roots,
)
from wattshed.llm.frames import (
    block_counts,
    cogroup_by_keys,
    replicate_across_salts,
    salt_rows,
    is_finite,
    is_sample_candidate,
    find_connected_components,
    tiles,
    unwrap_rows,
    wrap_rows,
)
from wattshed.operators.joins import broadcast_if_small
from wattshed.workspace import checkpoint

FIT_ROWS_PER_CELL = 32
KMEANS_ITERATIONS = 10
# Maximum number of elements in a single vector-by-centroid matrix product.
MAX_PRODUCT_VALUES = 1 << 21


def find_near_duplicates(
    df: DataFrame,
    *,
    threshold: float = 0.93,
    within: Column | None = None,
    cell_rows: int = 512,
    probes: int = 4,
    fit_values: int = 1 << 24,
    block_rows: int = 1024,
) -> DataFrame:
    """Group the rows of ``df`` (vec_id, embedding, ...) whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (number of other rows linked directly), ``component_id`` (smallest id in the connected
    component) and ``kept`` (whether the row has that id), overwriting input columns with those names. If
    ``within`` is set, only rows with the same non-null value are compared. Similarities are computed in
    double precision, so there are no false positives; a pair is missed if its vectors share none of their
    ``probes`` cells. There is about one cell per ``cell_rows`` vectors, and every vector is assigned. Each
    k-means fit samples at most ``fit_values`` vector elements, or the 64 vectors needed for two cells if larger.

    A row has no links if its id is null, or its vector is null, empty, all zeros or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked, and rows
    with the same id share a component. Empty input returns an empty result. The input is scanned three times.
    """
    # Shuffle float embeddings in single precision, and upcast them only for multiplication.
    is_float = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    scope = F.lit(0) if within is None else within
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    is_valid &= scope.isNotNull() & F.col("vec_id").isNotNull()
    content_hash = F.when(
        is_valid,
        F.struct(*[F.xxhash64(F.lit(seed), scope, vector) for seed in range(2)]),
    )
    rows = wrap_rows(
        df,
        id=F.col("vec_id").cast("long"),
        content=content_hash,
        scope=scope,
        vector=vector,
    )

    by_content = rows.filter("content IS NOT NULL").groupBy(
        "content", "scope", "vector"
    )
    nodes = by_content.agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = checkpoint(nodes.withColumn("node", F.monotonically_increasing_id()))
    points = assign_cells(
        nodes.drop("content"), cell_rows, probes, fit_values, threshold
    )
    links = checkpoint(
        _find_remaining_links(points, threshold, block_rows).union(
            _find_core_links(points)
        )
    )

    node_links = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts = node_links.selectExpr(
        "content", "first_id", "nvl(links, 0) + copies - 1 AS links"
    )
    rows = rows.join(checkpoint(link_counts), "content", "left")
    components = find_connected_components(
        links.select("a", "b").union(rows.select("id", "first_id"))
    )
    component_id = F.coalesce("component", "id")
    return unwrap_rows(
        rows.join(components.withColumnRenamed("node", "id"), "id", "left"),
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )


def assign_cells(
    points: DataFrame, cell_rows: int, probes: int, fit_values: int, threshold: float
) -> DataFrame:
    """Add the nearest ``cells`` and the ``core`` id (-1 if none) to ``points`` (node, scope, vector, ...)."""
    n_points, dim = points.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    target_cells = -(-n_points // cell_rows)
    fan_out = max(fit_values // dim // FIT_ROWS_PER_CELL, 2)
    n_cells = min(target_cells, fan_out)
    assigned = checkpoint(
        _assign_top_cells(
            points, _fit_top_centres(points, n_points, dim, n_cells, threshold), probes
        )
    )
    while n_cells < target_cells:
        n_cells = min(target_cells, n_cells * fan_out)
        centroids = _fit_child_centres(
            assigned, n_cells / n_points, fan_out, dim, threshold
        )
        assigned = checkpoint(_assign_child_cells(assigned, centroids, probes, dim))
    nearest = F.col("near")[0]
    core = F.when(
        nearest["cosine"] >= ((1 + threshold) / 2) ** 0.5 + 1e-9, nearest["cell"]
    ).otherwise(-1)
    return assigned.select(
        *points.columns, F.col("near.cell").alias("cells"), core.alias("core")
    )


def spherical_k_means(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Fit one unit-length centroid per ``FIT_ROWS_PER_CELL`` vectors. The sample must be in random order.

    Centroids with a similarity of at least ``threshold`` are deduplicated to avoid splitting a dense cluster.
    """
    sample = _l2_normalise(sample).astype(np.float32)
    centroids = sample[: -(-len(sample) // FIT_ROWS_PER_CELL)]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centres(sample, centroids, 1)[:, 0], sample)
        centroids = np.where(
            sums.any(axis=1, keepdims=True),
            _l2_normalise(sums).astype(np.float32),
            centroids,
        )
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _fit_top_centres(
    points: DataFrame, n_points: int, dim: int, n_cells: int, threshold: float
) -> np.ndarray:
    """Fit the top-level centroids on a hash-based sample."""
    if not n_points:
        return np.ones((1, 1), np.float32)
    row_hash = F.xxhash64("vector")
    sample_size = n_cells * FIT_ROWS_PER_CELL
    candidates = points.select("vector").filter(
        is_sample_candidate(row_hash, sample_size, F.lit(n_points))
    )
    return spherical_k_means(
        _pad_vectors(
            candidates.orderBy(row_hash).limit(sample_size).toArrow()["vector"], dim
        ),
        threshold,
    )


def _assign_top_cells(
    points: DataFrame, centroids: np.ndarray, probes: int
) -> DataFrame:
    """Add ``near``, an array of (cosine, cell) for each point's nearest centroids, with the closest first."""

    @F.arrow_udf("array<struct<cosine: double, cell: long>>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        cosines, cells = _probe_centres(vectors, centroids, probes)
        matches = pa.StructArray.from_arrays(
            [cosines.ravel(), cells.ravel()], ["cosine", "cell"]
        )
        return to_list_column(matches, cells.shape[1] * np.arange(len(cells) + 1))

    return points.withColumn("near", find_nearest_cells("vector"))


def _fit_child_centres(
    assigned: DataFrame, cells_per_row: float, fan_out: int, dim: int, threshold: float
) -> DataFrame:
    """Return (key, cell, centre) for up to ``fan_out`` children per parent cell ``key``, in proportion to its size."""

    def fit_cell(group: pa.Table) -> pa.Table:
        key = group["key"][0].as_py()
        sample = group.sort_by("draw")["vector"][: group["sample_rows"][0].as_py()]
        centroids = spherical_k_means(_pad_vectors(sample, dim), threshold)
        cells = key * fan_out + np.arange(len(centroids))
        return pa.table(
            {"key": np.full(len(cells), key), "cell": cells, "centre": list(centroids)}
        )

    members = assigned.selectExpr(
        "near[0].cell AS key", "vector", "xxhash64(vector, scope, near[0].cell) AS draw"
    )
    n_children = F.least(F.ceil(F.col("count") * cells_per_row), F.lit(fan_out))
    cell_sizes = checkpoint(
        members.groupBy("key")
        .count()
        .withColumn("sample_rows", n_children * FIT_ROWS_PER_CELL)
    )
    is_candidate = is_sample_candidate(
        F.col("draw"), F.col("sample_rows"), F.col("count")
    )
    candidates = members.join(broadcast_if_small(cell_sizes), "key").filter(
        is_candidate
    )
    return candidates.groupBy("key").applyInArrow(
        fit_cell, "key long, cell long, centre array<float>"
    )


def _assign_child_cells(
    assigned: DataFrame, centroids: DataFrame, probes: int, dim: int
) -> DataFrame:
    """Replace ``near`` with the nearest child cells, padding to ``probes`` entries by repeating the last one."""

    def probe_children(block: pa.Table, children: pa.Table) -> pa.Table:
        if not len(block) or not len(children):
            return pa.schema(
                {"node": pa.int64(), "cosine": pa.float64(), "cell": pa.int64()}
            ).empty_table()
        children = children.sort_by("cell")
        cosines, indices = _probe_centres(
            block["vector"], to_matrix(children["centre"]), probes
        )
        nodes = np.repeat(block["node"].to_numpy(), indices.shape[1])
        return pa.table(
            {
                "node": nodes,
                "cosine": cosines.ravel(),
                "cell": children["cell"].take(indices.ravel()),
            }
        )

    queries = assigned.select(
        "node", "vector", F.explode(F.array_distinct("near.cell")).alias("key")
    )
    salt_counts = block_counts(queries, F.lit(dim), MAX_PRODUCT_VALUES)
    sides = salt_rows(queries, salt_counts, "block", "node"), replicate_across_salts(
        centroids, salt_counts, "block"
    )
    matches = cogroup_by_keys(*sides, "key", "block").applyInArrow(
        probe_children, "node long, cosine double, cell long"
    )
    ranked = matches.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("cosine", "cell")), False).alias("near")
    )
    nearest = F.slice(
        F.concat("near", F.array_repeat(F.element_at("near", -1), probes)), 1, probes
    )
    return assigned.drop("near").join(ranked.withColumn("near", nearest), "node")


def _probe_centres(
    vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cosine similarities and indices of each vector's nearest centroids."""
    normalised = _l2_normalise(_pad_vectors(vectors, centroids.shape[1]))
    indices = _nearest_centres(normalised, centroids, min(probes, len(centroids)))
    return (
        np.column_stack(
            [
                (normalised * _l2_normalise(centroids[idx])).sum(axis=1)
                for idx in indices.T
            ]
        ),
        indices,
    )


def _find_core_links(points: DataFrame) -> DataFrame:
    """Return (node, links, a, b) for the links within each core."""
    members = points.filter("core >= 0").withColumn(
        "key", F.struct("scope", F.size("vector"), "core")
    )
    cores = checkpoint(
        members.groupBy("key").agg(
            F.sum("copies").alias("total"), F.min("first_id").alias("smallest")
        )
    )
    return members.join(broadcast_if_small(cores), "key").selectExpr(
        "node", "total - copies", "first_id", "smallest"
    )


def _find_remaining_links(
    points: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return (node, links, a, b) for the links between points that do not share a core.

    If a cell's largest core exceeds ``block_rows``, its points are compared only with the rest of the cell.
    """
    members = points.withColumn("cell", F.explode(F.array_distinct("cells")))
    members = members.withColumn(
        "key", F.struct("scope", F.size("vector"), "cell")
    ).drop("scope")
    large_cores = (
        members.filter("core >= 0")
        .groupBy("key", "core")
        .count()
        .filter(F.col("count") > block_rows)
    )
    large_cores = checkpoint(
        large_cores.groupBy("key").agg(F.max_by("core", "count").alias("crowd"))
    )
    members = members.join(broadcast_if_small(large_cores), "key", "left")
    sides = (
        members.withColumn("of_crowd", F.expr(flag_expr)).withColumn(
            "key", F.struct("key", "of_crowd")
        )
        for flag_expr in (
            "core <=> crowd",
            "explode(if(core <> crowd, array(false, true), array(false)))",
        )
    )
    return tiles(*sides, F.lit(1), block_rows, "node").applyInArrow(
        lambda left, right: _compare_blocks(left, right, threshold),
        "node long, links long, a long, b long",
    )


def _nearest_centres(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, with the closest first."""
    chunks = np.array_split(
        vectors, len(vectors) * len(centroids) // MAX_PRODUCT_VALUES + 1
    )
    return np.concatenate(
        [
            np.argpartition(-chunk @ centroids.T, [0, k - 1])[:, :k].copy()
            for chunk in chunks
        ]
    )


def _compare_blocks(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest (a, b) of the tile's links, and the number of rows linked to each left vector."""
    left_idx = right_idx = np.zeros(0, np.int64)
    if len(left) and len(right):
        is_match = (
            _l2_normalise(to_matrix(left["vector"]))
            @ _l2_normalise(to_matrix(right["vector"])).T
            >= threshold
        )
        is_match &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
        left_cores = left["core"].to_numpy()[:, None]
        left_idx, right_idx = np.nonzero(
            is_match & ((left_cores < 0) | (left_cores != right["core"].to_numpy()))
        )
        for left_cells in to_matrix(left["cells"]).T:
            lower_cells = np.where(left_cells < left["cell"][0].as_py(), left_cells, -1)
            for right_cells in to_matrix(right["cells"]).T:
                keep_mask = lower_cells[left_idx] != right_cells[right_idx]
                left_idx = left_idx[keep_mask]
                right_idx = right_idx[keep_mask]
    ids, nodes = (
        np.concatenate([left[name].to_numpy(), right[name].to_numpy()])
        for name in ("first_id", "node")
    )
    link_counts = np.bincount(
        left_idx, right["copies"].to_numpy()[right_idx], len(ids)
    ).astype(np.int64)
    roots = component_roots(len(ids), left_idx, len(left) + right_idx)
    mask = (link_counts > 0) | (roots != np.arange(len(ids)))
    return pa.table(
        {
            "node": nodes[mask],
            "links": link_counts[mask],
            "a": ids[mask],
            "b": ids[roots[mask]],
        }
    )


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    padded = np.zeros((len(vectors), dim))
    padded[owners(offsets), concat_ranges(0, np.diff(offsets))] = values
    return padded


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows as doubles. Prescaling by a power of two is exact and avoids overflow and underflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)
