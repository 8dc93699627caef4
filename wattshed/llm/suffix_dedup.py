"""Exact substring deduplication: remove long byte sequences that also occur in an earlier document.

Distinct texts are concatenated in id order and split into blocks. Prefix doubling ranks the
suffixes up to the threshold length, and a window is a duplicate if its rank points into a
document with a smaller id (based on Lee et al., "Deduplicating training data makes language
models better", 2022). No task holds more than one block or one document at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import flatten_bytes, run_bounds
from wattshed.llm.frames import digest, unwrap_rows, with_cumulative_offset, wrap_rows
from wattshed.llm.prefix_doubling import BLOCK_SCHEMA, Block, rank_windows
from wattshed.llm.scratch import ScratchDir
from wattshed.workspace import checkpoint

SPANS_TYPE = "array<struct<start: long, end: long>>"
# The default shuffle budget for a sort is this fraction of the corpus size, but at least MIN_SHUFFLE_BYTES.
SHUFFLE_SHARE = 0.9
MIN_SHUFFLE_BYTES = 128 << 20
# Inclusive range of UTF-8 continuation bytes.
CONTINUATION_BYTES = b"\x80", b"\xbf"


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    seed_bytes: int = 8,
    block_bytes: int = 2 << 20,
    shuffle_bytes: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` UTF-8 bytes from ``docs`` (doc_id, text, ...).

    A substring is a duplicate if it also occurs in a document with a smaller id. Matches never cross document
    boundaries, may overlap, and are computed on the original input. Returns one row per input row, adding or
    replacing these columns: ``n_bytes``, the original size; ``removed``, the merged removed spans as
    zero-based, end-exclusive (start, end) byte offsets into the original; ``kept_bytes``, the remaining
    bytes; and ``text``, the remaining bytes without any partial characters left at span boundaries.

    Null texts stay null and count as zero bytes. Rows with a null id are excluded from matching.
    Rows that share an id, identical or not, are not deduplicated against each other. Empty input yields empty output.

    The result is exact for texts of any length: prefix doubling starts from the ``seed_bytes`` bytes at each
    position, and hash collisions cannot cause false matches. ``shuffle_bytes`` caps the size of the keys on disk at once.
    Neither these two settings nor ``block_bytes`` affects the result.
    """
    if (
        min(min_bytes, seed_bytes, block_bytes) < 1
        or block_bytes + min_bytes > 2**31
        or seed_bytes > 8
    ):
        raise ValueError(
            "lengths must be positive, a seed at most 8 bytes, and a block below 2 GiB"
        )
    text = F.coalesce("text", F.lit(""))
    wrapped = wrap_rows(
        docs,
        id=F.col("doc_id"),
        digest=digest(text),
        size=F.octet_length(text).cast("long"),
    )
    eligible = wrapped.filter(F.col("id").isNotNull() & (F.col("size") >= min_bytes))
    with ScratchDir(docs.sparkSession, "suffix-dedup") as scratch:
        doc_digests = scratch.store(eligible.drop("row").distinct())
        layout = scratch.store(_assign_corpus_offsets(doc_digests))
        corpus_bytes = layout.agg(F.sum("size")).first()[0] or 0
        texts = (
            eligible.groupBy("digest")
            .agg(F.first("row.text").cast("binary").alias("text"))
            .join(layout, "digest")
        )
        blocks = scratch.store(_split_into_blocks(texts, min_bytes, block_bytes))
        shuffle_bytes = shuffle_bytes or max(
            SHUFFLE_SHARE * corpus_bytes, MIN_SHUFFLE_BYTES
        )
        ranked = rank_windows(blocks, min_bytes, seed_bytes, shuffle_bytes, scratch)

        repeats = ranked.mapInArrow(
            lambda batches: _find_repeated_spans(batches, min_bytes),
            "origin long, start long, end long",
        )
        spans = repeats.groupBy("origin").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
        spans_by_digest = scratch.store(
            layout.join(spans, "origin", "left").select("digest", "first_id", "spans")
        )
        full_span = F.array(F.struct(F.lit(0), "size")).cast(SPANS_TYPE)
        spans = F.when(F.col("id") > F.col("first_id"), full_span).otherwise(
            _merge_spans(F.col("spans"))
        )
        removals = doc_digests.join(spans_by_digest, "digest").select(
            "id", "digest", spans.alias("spans")
        )
        removals = checkpoint(removals.filter("spans IS NOT NULL"))

    original = F.col("row.text")
    spans = F.col("spans")
    deduped = wrapped.join(removals, ["id", "digest"], "left").withColumns(
        {
            "text": _remove_spans(original, spans, _characters_between),
            "removed": F.coalesce(spans, F.array().cast(SPANS_TYPE)),
            "kept": _remove_spans(
                F.coalesce(original, F.lit("")), spans, _bytes_between
            ).cast("binary"),
        }
    )
    return unwrap_rows(
        deduped,
        text=F.col("text"),
        n_bytes=F.col("size"),
        removed=F.col("removed"),
        kept_bytes=F.col("kept"),
    )


def _assign_corpus_offsets(doc_digests: DataFrame) -> DataFrame:
    """Assign each distinct text its corpus offset (``origin``) and the offset where smaller ids end (``limit``).

    A one-byte gap follows each text so that matches cannot cross document boundaries.
    """
    texts = (
        doc_digests.groupBy("digest", "size")
        .agg(F.min("id").alias("first_id"))
        .withColumn("corpus", F.lit(0))
    )
    offsets = with_cumulative_offset(
        texts, ["corpus"], ["first_id", "digest"], F.col("size") + 1
    )
    offsets = checkpoint(
        offsets.selectExpr("digest", "size", "first_id", "start AS origin")
    )
    return offsets.join(
        checkpoint(offsets.groupBy("first_id").agg(F.min("origin").alias("limit"))),
        "first_id",
    )


def _split_into_blocks(
    texts: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Split texts at block boundaries, extending each segment to the end of the last window that starts in it."""
    last_start = F.col("origin") + F.col("size") - window_size
    block_offsets = F.sequence(
        F.col("origin") - F.col("origin") % block_bytes, last_start, F.lit(block_bytes)
    )
    start = F.greatest("origin", "address")
    end = F.least(last_start, F.col("address") + block_bytes - 1) + window_size
    segment = F.substring(
        "text", (start - F.col("origin") + 1).cast("int"), (end - start).cast("int")
    )
    return (
        texts.withColumn("address", F.explode(block_offsets))
        .select(
            "address", "origin", "limit", start.alias("start"), segment.alias("piece")
        )
        .groupBy("address")
        .applyInArrow(
            lambda segments: _build_block(segments.sort_by("start"), window_size).row(),
            BLOCK_SCHEMA,
        )
    )


def _build_block(segments: pa.Table, window_size: int) -> Block:
    data, bounds = flatten_bytes(segments["piece"])
    is_window_start = np.ones(len(data), bool)
    is_window_start[bounds[1:, None] - np.arange(1, window_size)] = False
    starts, origins, limits = (
        segments[name].to_numpy() for name in ("start", "origin", "limit")
    )
    return Block(
        segments["address"][0].as_py(),
        starts,
        np.diff(bounds),
        origins,
        limits,
        is_window_start,
        data,
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte span covered by each run of duplicate windows, relative to the start of its text."""
    for block in (
        Block.read(batch, row) for batch in batches for row in range(len(batch))
    ):
        duplicate_indices = np.flatnonzero(
            block.live & (block.ranks < np.repeat(block.limits, block.lengths))
        )
        positions = block.positions_of(duplicate_indices)
        runs = run_bounds(positions - np.arange(len(duplicate_indices)))
        origins = block.per_byte(block.origins, duplicate_indices[runs[:-1]])
        starts = positions[runs[:-1]] - origins
        yield pa.record_batch(
            {
                "origin": origins,
                "start": starts,
                "end": starts + np.diff(runs) + window_size - 1,
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.arrays_zip(first_spans["start"], last_spans["end"]).cast(SPANS_TYPE)


def _remove_spans(
    text: Column, spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Concatenate the text outside ``spans``. Spark concatenates strings bytewise, even if they are invalid UTF-8."""

    def concat_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.concat_ws(
            "", F.zip_with(starts, ends, lambda start, end: slice_fn(data, start, end))
        )

    # Wrap the text in a single-element array so it is cast to binary once rather than once per segment.
    return F.when(spans.isNull(), text).otherwise(
        F.transform(F.array(text.cast("binary")), concat_segments)[0]
    )


def _bytes_between(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
        "string"
    )


def _characters_between(data: Column, start: Column, end: Column) -> Column:
    def find_char_boundary(offset: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary in the ``step`` direction, at most three bytes away."""
        positions = [offset + step * distance for distance in range(4)]
        continuation_flags = [
            F.substring(data, (pos + 1).cast("int"), 1).between(*CONTINUATION_BYTES)
            for pos in positions
        ]
        return F.coalesce(
            *[F.when(~flag, pos) for flag, pos in zip(continuation_flags, positions)],
            offset,
        )

    return _bytes_between(
        data, find_char_boundary(start, 1), find_char_boundary(end, -1)
    )
