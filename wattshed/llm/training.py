"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import single
from wattshed.llm.frames import is_sample_candidate
from wattshed.workspace import checkpoint


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample whole texts from ``docs`` (doc_id, text), with a mask of those labelled 1 in ``labels`` (doc_id, label).

    The sample holds at most ``rows_per_class`` texts per class and ``max_bytes`` in total. Sampling is
    hash-based, so it does not depend on row order or partitioning. Null ids, null texts and labels other
    than 0 and 1 are dropped. Identical texts are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    with_counts = doc_labels.join(
        F.broadcast(doc_labels.groupBy("label").count()), "label"
    )
    candidates = checkpoint(
        with_counts.filter(
            is_sample_candidate(F.xxhash64("doc_id"), rows_per_class, F.col("count"))
        )
    )
    negatives, positives = (
        candidates.filter(f"label = {n}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for n in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    texts = checkpoint(texts.withColumn("draw", F.xxhash64("text")))
    selected_hashes = []
    for text_hash, num_bytes in (
        texts.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .take(2 * rows_per_class)
    ):
        if num_bytes <= max_bytes:
            selected_hashes.append(text_hash)
            max_bytes -= num_bytes
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return single(sample["text"]), sample["label"].to_numpy() == 1
