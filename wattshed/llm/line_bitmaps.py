"""Hash-based line deduplication that produces a keep bitmap for each document.

Each line becomes a (hash, document, position) record. Spark range-partitions the records and sorts
them in that order, so a single streaming pass sees each line's first occurrence before its duplicates.
The partition key includes the document, which avoids skew by spreading very common lines over many
partitions. Only the first few documents of each partition's first and last hash remain undecided, and a
second pass resolves just those records. No text is shuffled until ``drop_lines`` applies the bitmaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    lengths_to_bounds,
    flatten_lists,
    to_list_column,
    owners,
    concat_ranges,
    run_bounds,
    text_chunk_slices,
)
from wattshed.llm.frames import unwrap_rows, wrap_rows
from wattshed.llm.gap_codes import delta_encode, decode_gaps
from wattshed.operators.joins import join_null_safe
from wattshed.workspace import checkpoint

DOCUMENT_KEY_COLUMNS = ["doc_id", "fingerprint"]
# The first 128 bits of a key's SHA-256, split into two 64-bit columns.
HASH_COLUMNS = ["high", "low"]
LINE_HASH_SCHEMA = "doc_id long, fingerprint long, n_lines long, high array<long>, low array<long>, position array<int>"
DROP_CANDIDATE_SCHEMA = "doc_id long, fingerprint long, high long, low long, position int, undecided boolean"
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LineDedupRule:
    """Settings that control which duplicate lines are dropped.

    A line's dedup key is the line trimmed of ASCII whitespace, with A to Z lowercased. A key is eligible if
    it has at least ``min_length`` code points and occurs in at least ``min_documents`` documents. Of these, its
    owner is the one with the smallest id, or the largest if ``largest_id_wins`` is set. The owner keeps its
    first occurrence, or all of them if ``owner_keeps_all`` is set. Every other occurrence is dropped.
    """

    min_length: int = 1
    min_documents: int = 1
    largest_id_wins: bool = False
    owner_keeps_all: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("a key is found in at least one document")


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return (doc_id, fingerprint, n_lines, n_dropped, keep) for each distinct (doc_id, text) in ``docs``.

    ``keep`` is a run-length encoded bitmap with one bit per line. Runs alternate between kept and dropped
    lines, starting with kept, in the ``gap_codes`` encoding. ``fingerprint`` is a hash linking it to its text.

    Texts of any length are split on line feeds; a null or empty text counts as one empty line. Duplicate rows
    count as one document. Different texts with the same id are separate documents, with ties broken by
    fingerprint. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        *[column.alias(name) for name, column in _identity().items()],
        F.col("text").alias("text"),
    )
    hashed = checkpoint(
        texts.mapInArrow(
            lambda batches: _hash_lines(batches, rule), LINE_HASH_SCHEMA
        ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    order = [
        *HASH_COLUMNS,
        (F.desc_nulls_last if rule.largest_id_wins else F.asc_nulls_last)("doc_id"),
        "fingerprint",
    ]

    def scan_partitions(partitioned: DataFrame, keys_are_whole: bool) -> DataFrame:
        sorted_lines = partitioned.sortWithinPartitions(*order, "position")
        return sorted_lines.mapInArrow(
            lambda batches: _find_drop_candidates(batches, rule, keys_are_whole),
            DROP_CANDIDATE_SCHEMA,
        )

    lines = hashed.select(
        *DOCUMENT_KEY_COLUMNS, F.inline(F.arrays_zip(*HASH_COLUMNS, "position"))
    )
    first_pass = checkpoint(
        scan_partitions(lines.repartitionByRange(*order), keys_are_whole=False)
    )
    second_pass = scan_partitions(
        first_pass.filter("undecided").drop("undecided").repartition(*HASH_COLUMNS),
        keys_are_whole=True,
    )
    dropped = (
        first_pass.filter("NOT undecided")
        .union(second_pass)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("position")).alias("dropped"))
    )
    return join_null_safe(
        hashed.select(*DOCUMENT_KEY_COLUMNS, "n_lines"),
        dropped,
        DOCUMENT_KEY_COLUMNS,
        "left",
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "n_lines",
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.arrow_udf(_encode_bitmaps, "binary")("n_lines", "dropped").alias("keep"),
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of every row in ``docs`` by its keep bitmap, and add ``n_lines`` and ``n_dropped``.

    The two counts overwrite input columns of the same name; other columns pass through. A null text stays
    null, and a text with every line dropped becomes empty. A text that has no bitmap, or has changed since its
    bitmap was built, is returned unchanged with null counts.
    """
    joined = join_null_safe(
        wrap_rows(docs, **_identity()),
        bitmaps.hint("shuffle_hash"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    original = F.col("row.text")
    has_drops = F.col("n_dropped") > 0
    filtered = F.arrow_udf(_apply_bitmaps, "string")(
        F.when(has_drops, original), F.when(has_drops, F.col("keep"))
    )
    counts = {name: F.col(name) for name in ("n_lines", "n_dropped")}
    return unwrap_rows(
        joined, text=F.when(has_drops, filtered).otherwise(original), **counts
    )


def _identity() -> dict[str, Column]:
    doc_id = F.col("doc_id").cast("long")
    return {"doc_id": doc_id, "fingerprint": F.xxhash64(doc_id, "text")}


def _hash_lines(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        lines = pc.split_pattern(rows["text"].fill_null(""), "\n")
        counts = lines.value_lengths().to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= rule.min_length)
        digests = b"".join(
            hashlib.sha256(key).digest()
            for key in keys.take(eligible).cast(pa.binary()).to_pylist()
        )
        high, low, *_ = np.frombuffer(digests, "<i8").reshape(-1, 4).T
        records = {
            "high": high,
            "low": low,
            "position": concat_ranges(0, counts)[eligible].astype(np.int32),
        }
        bounds = np.searchsorted(eligible, lengths_to_bounds(counts))
        list_columns = {
            name: to_list_column(values, bounds) for name, values in records.items()
        }
        yield pa.record_batch(
            {name: rows[name] for name in DOCUMENT_KEY_COLUMNS}
            | {"n_lines": counts}
            | list_columns
        )


def _find_drop_candidates(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule, keys_are_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition and yield the records to drop, plus those whose outcome depends on other partitions.

    Only records from the current key's first ``min_documents`` documents are buffered between batches.
    """
    buffered = []
    is_first_key_partial = not keys_are_whole
    for batch in filter(len, batches):
        records = pa.concat_batches([*buffered, batch])
        key_idx, is_leading, drop_mask = _flag_duplicates(records, rule)
        is_buffered = is_leading & (key_idx == key_idx[-1])
        undecided = is_leading & (key_idx == 0) & is_first_key_partial
        yield records.append_column("undecided", pa.array(undecided)).filter(
            (drop_mask | undecided) & ~is_buffered
        )
        buffered = [records.filter(is_buffered)]
        is_first_key_partial &= key_idx[-1] == 0
    for records in buffered:
        *_, drop_mask = _flag_duplicates(records, rule)
        undecided = np.full(len(records), not keys_are_whole)
        yield records.append_column("undecided", pa.array(undecided)).filter(
            drop_mask | undecided
        )


def _flag_duplicates(
    records: pa.RecordBatch, rule: LineDedupRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-record key indices, a mask of each key's first ``min_documents`` documents, and a drop mask."""
    columns = [
        records[name].fill_null(0).to_numpy()
        for name in (*HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS)
    ]
    key_bounds = run_bounds(*columns[: len(HASH_COLUMNS)])
    key_idx = owners(key_bounds)
    doc_idx = owners(run_bounds(*columns))
    doc_idx -= doc_idx[key_bounds[:-1]][key_idx]
    is_common = (doc_idx[key_bounds[1:] - 1] + 1 >= rule.min_documents)[key_idx]
    is_duplicate = (
        doc_idx > 0
        if rule.owner_keeps_all
        else np.arange(len(records)) > key_bounds[key_idx]
    )
    return key_idx, doc_idx < rule.min_documents, is_common & is_duplicate


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    """Run-length encode bitmaps from ascending dropped-line positions. Run lengths are the gaps between bit flips."""
    positions, bounds = flatten_lists(dropped)
    runs = run_bounds(positions - np.arange(len(positions)), owners(bounds))
    flips = (
        np.column_stack([positions[runs[:-1]], positions[runs[1:] - 1] + 1])
        .ravel()
        .astype(np.int64)
    )
    flip_bounds = 2 * np.searchsorted(runs, bounds)
    return delta_encode(
        np.insert(flips, flip_bounds[1:], n_lines.to_numpy()),
        flip_bounds + np.arange(len(bounds)),
    )


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    lines, (run_lengths, bounds) = pc.split_pattern(texts, "\n"), decode_gaps(bitmaps)
    keep_mask = np.repeat(concat_ranges(0, np.diff(bounds)) % 2 == 0, run_lengths)
    output_bounds = lengths_to_bounds(keep_mask)[
        lengths_to_bounds(lines.value_lengths().fill_null(0).to_numpy())
    ]
    return pc.binary_join(
        to_list_column(lines.flatten().filter(keep_mask), output_bounds), "\n"
    )
