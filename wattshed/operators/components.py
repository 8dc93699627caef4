"""Connected components by randomised contraction.

Each iteration maps every node to the node with the lowest random priority that it is known to be connected
to, which shrinks the graph by a constant factor regardless of its shape (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). A task follows all edges in one Arrow batch rather
than only direct neighbours, which eliminates most iterations at a fixed memory cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.session import register_pickle_by_value
from wattshed.workspace import checkpoint

register_pickle_by_value(__name__)

# Small partitions are coalesced so that each task gets about one full Arrow batch of edges.
EDGES_PER_TASK = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the edges (a, b). Ids are longs; a component's id is a member node."""
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    for seed in count():
        coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
        prioritised = coalesced.select(
            "a", "b", F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed))
        )
        mapping = checkpoint(
            prioritised.mapInArrow(
                _find_local_roots, "node long, root long, priority long"
            )
            .groupBy("node")
            .agg(
                F.min_by("root", "priority").alias("component"),
                (F.min("root") != F.max("root")).alias("torn"),
            )
        )
        mappings.append(mapping.drop("torn"))
        if mapping.filter("torn").isEmpty():
            break
        contracted = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        edges = checkpoint(
            contracted.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    components = mappings.pop()
    while mappings:
        components = relabel(mappings.pop(), "component", components)
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their component ids. Nodes with no edges are left unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch of edges to the lowest-priority node reachable within that batch."""
    for batch in batches:
        a, b, priority_a, priority_b = (column.to_numpy() for column in batch.columns)
        endpoints = np.column_stack(
            [np.concatenate([priority_a, priority_b]), np.concatenate([a, b])]
        )
        nodes_by_priority, indices = np.unique(endpoints, axis=0, return_inverse=True)
        left, right = indices.reshape(2, -1)
        root = np.arange(len(nodes_by_priority))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        priority, node = nodes_by_priority.T
        yield pa.record_batch(
            {"node": node, "root": node[root], "priority": priority[root]}
        )
