"""Corpus-wide deduplication of lines or paragraphs.

Each text is split once into a table of unit sizes and normalised digests. Units are numbered across the corpus
in rank order, so a single hash aggregate finds each digest's first occurrence and count. Both are partially
aggregated before the shuffle, and the result is joined only to the document that keeps the unit. A line shared
by a third of all documents therefore causes no skew. The texts are read a second time only to remove spans at
the offsets computed from the unit sizes.

Short units can repeat by chance, so duplicates are evaluated in consecutive runs within each document: a copied
list of short lines is removed, while an isolated "yes" is kept unless it is frequent enough to be boilerplate.

A passage pasted into the middle of a line does not produce a duplicate line. To detect it, the
sentences within lines can be hashed as additional units in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.llm.arrays import (
    lengths_to_bounds,
    flatten_lists,
    to_list_column,
    owners,
    chunk_slices,
    concat_ranges,
    run_bounds,
)
from wattshed.llm.frames import digest, unwrap_rows, with_cumulative_offset, wrap_rows
from wattshed.llm.scratch import ScratchDir
from wattshed.operators.joins import broadcast_if_small
from wattshed.workspace import checkpoint

# Each pattern matches one unit and its trailing delimiters. Matches are contiguous, so cumulative sizes give offsets.
# To keep them contiguous, a sentence match includes the preceding line feeds, which are not part of the sentence.
UNIT_PATTERNS = {
    "line": r"[^\n]++\n?|\n",
    "paragraph": r"(?s).+?(?:\n[ \t\r]*+\n(?:[ \t\r\n]*\n)?|(?!.))",
    "sentence": r"\G\n*+(?=[^\n])(?:[^.!?\n]++|[.!?](?! ))*+(?:[.!?] ++)?",
}
DEFAULT_UNITS = {"line": 20}
BOILERPLATE_THRESHOLD = 10
UNIT_FIELDS = ("kind", "gap", "chars", "bytes", "length")
SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"
REMOVED_SPANS_SCHEMA = f"removed {SPAN_ARRAY_TYPE}, removed_bytes {SPAN_ARRAY_TYPE}"
PORTION_UNITS = 200_000


def normalised(unit: Column) -> Column:
    """Lowercase a unit, collapse each run of characters other than letters, marks and numbers to a space, and trim."""
    return F.trim(
        F.regexp_replace(
            F.lower(unit), r"(?! [\p{L}\p{M}\p{N}])[^\p{L}\p{M}\p{N}]+", " "
        )
    )


def remove_repeated_units(
    docs: DataFrame,
    units: Mapping[str, int] = DEFAULT_UNITS,
    *,
    rank: Column | None = None,
    boilerplate_from: int = BOILERPLATE_THRESHOLD,
) -> DataFrame:
    """Deduplicate lines, paragraphs or sentences in ``docs`` (doc_id, text, ...), keeping the first occurrence.

    ``units`` maps each unit kind to hash to the minimum length, in normalised characters, at which a run of
    consecutive duplicates is removed. Blank units, such as empty lines and closing braces, don't end a run. They
    are removed if they fall inside it or if nothing else would remain. Two cases are removed regardless of length:
    an exact copy of an earlier text that contains words, and each duplicate of a line or paragraph that contains
    a letter or number and occurs at least ``boilerplate_from`` times.

    Documents are ordered by ``rank``, if given, and then by ``doc_id``, both with nulls last. Remaining
    ties are broken by a hash of the text. Within a document, occurrences are ordered by position.

    Returns one row per input row. ``text`` is the remaining text, and ``removed`` lists the (start, end) of each
    outermost removed unit as zero-based, end-exclusive character offsets into the original. Both overwrite input
    columns of the same name. Null and empty texts are unchanged. Invalid UTF-8 bytes are treated as U+FFFD, and
    are replaced with it in any text that is modified. Rows with the same rank, id and text count as one document
    and all get the same result. Empty input produces empty output. Texts of any length are split in full, so a
    single task holds all units of a text.
    """
    if not units or units.keys() - UNIT_PATTERNS.keys():
        raise ValueError(
            f"units must be some of {sorted(UNIT_PATTERNS)}, not {sorted(units)}"
        )
    order = [F.col("doc_id")] if rank is None else [rank, F.col("doc_id")]
    key_parts = [
        *(part for key in order for part in (key.isNull(), key)),
        F.xxhash64("text"),
    ]
    keyed_docs = wrap_rows(
        docs,
        doc=F.struct(*[part.alias(f"part_{n}") for n, part in enumerate(key_parts)]),
    )
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        doc_units = scratch.store(_split_into_units(keyed_docs, units))
        doc_offsets = scratch.store(_places(doc_units))
        groups = scratch.store(
            _group_duplicates(doc_units, doc_offsets, boilerplate_from)
        )
        # Materialize this side of the join so AQE can split a partition skewed by a heavily duplicated row.
        spans = checkpoint(
            scratch.store(_find_removed_spans(doc_units, doc_offsets, groups, units))
        )
    removed = F.coalesce("removed", F.array().cast(SPAN_ARRAY_TYPE))
    return unwrap_rows(
        keyed_docs.join(spans, "doc", "left"),
        text=_strip_removed_spans(F.col("row.text")),
        removed=removed,
    )


def _split_into_units(keyed_docs: DataFrame, units: Mapping[str, int]) -> DataFrame:
    """Return (row_id, doc, whole, units): each non-empty text's digest and its unit metadata, ordered by kind."""
    text = F.col("row.text")

    def extract_units(kind_idx: int, kind: str) -> Column:
        def build_unit_struct(unit: Column, normalised_unit: Column) -> Column:
            n_bytes = F.octet_length(unit)
            length = F.length(normalised_unit)
            is_sentence = kind == "sentence"
            return F.struct(
                F.lit(kind_idx).alias("kind"),
                (
                    n_bytes - F.octet_length(F.ltrim(unit, F.lit("\n")))
                    if is_sentence
                    else F.lit(0)
                ).alias("gap"),
                F.length(unit).alias("chars"),
                n_bytes.alias("bytes"),
                length.alias("length"),
                (F.lit(False) if is_sentence else length < units[kind]).alias(
                    "is_short"
                ),
                F.when(
                    normalised_unit != "",
                    digest(F.concat(F.lit(str(kind_idx)), normalised_unit)),
                ).alias("digest"),
            )

        matches = F.array(
            F.regexp_extract_all(F.make_valid_utf8(text), F.lit(UNIT_PATTERNS[kind]), 0)
        )
        return F.transform(
            matches,
            lambda arr: F.zip_with(
                arr, F.transform(arr, normalised), build_unit_struct
            ),
        )[0]

    return keyed_docs.filter(text != "").select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc",
        digest(F.concat(F.lit("text"), text)).alias("whole"),
        F.concat(
            *[extract_units(kind_idx, kind) for kind_idx, kind in enumerate(units)]
        ).alias("units"),
    )


def _places(doc_units: DataFrame) -> DataFrame:
    """Return one (row_id, doc, start) row per document, where ``start`` counts all preceding texts and units."""
    documents = doc_units.groupBy("doc", F.size("units.kind").alias("size")).agg(
        F.min("row_id").alias("row_id")
    )
    return with_cumulative_offset(documents, [], ["doc"], F.col("size") + 1).select(
        "row_id", "doc", "start"
    )


def _digests(doc_units: DataFrame) -> DataFrame:
    """Return ``row_id`` with ``digest`` and ``is_short`` arrays. Index 0 is the whole text; its units start at 1."""
    return doc_units.select(
        "row_id",
        F.array_prepend("units.digest", F.col("whole")).alias("digest"),
        F.array_prepend("units.is_short", False).alias("is_short"),
    )


def _explode_occurrences(digests: DataFrame, key: str) -> DataFrame:
    """Explode the digest arrays into one (key, number, digest, is_short) row per text and non-blank unit."""
    exploded = digests.select(
        key, F.posexplode(F.arrays_zip("digest", "is_short")).alias("number", "unit")
    )
    return exploded.select(key, "number", "unit.*").filter("digest IS NOT NULL")


def _group_duplicates(
    doc_units: DataFrame, places: DataFrame, boilerplate_from: int
) -> DataFrame:
    """Return one (start, first, boilerplate) row per digest.

    ``start`` is the offset of the earliest document containing it, and ``first`` is its first index in that
    document. ``boilerplate`` is the digest itself if it counts as boilerplate, and null otherwise.
    """
    start = F.min("start")
    return (
        _explode_occurrences(_digests(doc_units).join(places, "row_id"), "start")
        .groupBy("digest")
        .agg(
            start.alias("start"),
            (F.min(F.col("start") + F.col("number")) - start)
            .cast("int")
            .alias("first"),
            F.when(F.count_if("is_short") >= boilerplate_from, F.col("digest")).alias(
                "boilerplate"
            ),
        )
        .drop("digest")
    )


def _find_removed_spans(
    doc_units: DataFrame, places: DataFrame, groups: DataFrame, units: Mapping[str, int]
) -> DataFrame:
    """Return (doc, removed, removed_bytes) for each document with at least one span to remove."""
    boilerplate_digests = broadcast_if_small(
        groups.select(F.col("boilerplate").alias("digest")).dropna()
    )
    matches = (
        _explode_occurrences(_digests(doc_units), "row_id")
        .filter("is_short")
        .join(boilerplate_digests, "digest", "left_semi")
    )
    boilerplate = matches.join(places, "row_id").select(
        "start", F.col("number").alias("boilerplate")
    )
    # A document's flags are spread across all tasks, so partial aggregation before the shuffle would not help.
    doc_flags = (
        groups.select("start", "first")
        .unionByName(boilerplate, allowMissingColumns=True)
        .repartition("start")
        .groupBy("start")
        .agg(*[F.collect_list(name).alias(name) for name in ("first", "boilerplate")])
    )
    unit_metadata = doc_units.select(
        "row_id", *[f"units.{name}" for name in UNIT_FIELDS]
    )
    flagged = unit_metadata.join(places.join(doc_flags, "start", "left"), "row_id")
    min_chars = np.array(list(units.values()))

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                batch["kind"].value_lengths().to_numpy(), PORTION_UNITS
            ):
                yield _outermost_spans(
                    batch[chunk], _removal_mask(batch[chunk], min_chars)
                )

    return flagged.mapInArrow(
        compute_spans,
        StructType([places.schema["doc"], *StructType.fromDDL(REMOVED_SPANS_SCHEMA)]),
    )


def _membership_masks(
    index_lists: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row index lists to two boolean masks: one over the texts and one over their units."""
    indices, index_bounds = flatten_lists(index_lists)
    text_offsets = bounds[:-1] + np.arange(len(index_lists))
    mask = np.zeros(bounds[-1] + len(index_lists), bool)
    mask[text_offsets[owners(index_bounds)] + indices] = True
    return mask[text_offsets], np.delete(mask, text_offsets)


def _removal_mask(rows: pa.RecordBatch, min_chars: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the units to remove, evaluated per (document, kind) group."""
    (kind, bounds), (length, _) = flatten_lists(rows["kind"]), flatten_lists(
        rows["length"]
    )
    (is_original, is_first), (_, is_boilerplate) = (
        _membership_masks(rows[name], bounds) for name in ("first", "boilerplate")
    )
    row_idx = owners(bounds)
    group_idx = owners(run_bounds(row_idx, kind))

    duplicates = np.flatnonzero((length > 0) & ~is_first)
    runs = run_bounds(group_idx[duplicates], np.cumsum(is_first)[duplicates])
    run_first = duplicates[runs[:-1]]
    run_last = duplicates[runs[1:] - 1]
    is_long = (
        np.diff(lengths_to_bounds(length[duplicates] + 1)[runs]) - 1
        >= min_chars[kind[run_first]]
    )
    drops_group = ~np.isin(group_idx[run_first], group_idx[is_first]) & (
        is_long | ~is_original[row_idx[run_first]]
    )

    drop_mask = np.isin(group_idx, group_idx[run_first[drops_group]]) | (
        is_boilerplate & ~is_first
    )
    drop_mask[
        concat_ranges(run_first[is_long], (run_last - run_first + 1)[is_long])
    ] = True
    return drop_mask


def _outermost_spans(rows: pa.RecordBatch, drop_mask: np.ndarray) -> pa.RecordBatch:
    """Return the offsets of the outermost removed units. Units of different kinds are either nested or disjoint."""
    (kind, bounds), (gap, _) = flatten_lists(rows["kind"]), flatten_lists(rows["gap"])
    row_idx = owners(bounds)
    group_bounds = run_bounds(row_idx, kind)

    def compute_offsets(size_field: str) -> np.ndarray:
        offsets = lengths_to_bounds(flatten_lists(rows[size_field])[0])
        return (
            np.stack([offsets[:-1] + gap, offsets[1:]])
            - np.repeat(offsets[group_bounds[:-1]], np.diff(group_bounds))
        )[:, drop_mask]

    spans = {
        "removed": compute_offsets("chars"),
        "removed_bytes": compute_offsets("bytes"),
    }
    row_idx = row_idx[drop_mask]
    starts, ends = spans["removed"] + (row_idx << 32)
    order = np.lexsort([-ends, starts])
    outermost = order[
        starts[order] >= np.maximum.accumulate(np.append(0, ends[order]))[:-1]
    ]
    bounds = run_bounds(row_idx[outermost])
    list_columns = {
        name: to_list_column(
            pa.StructArray.from_arrays(
                [arr[outermost] for arr in offsets], ["start", "end"]
            ),
            bounds,
        )
        for name, offsets in spans.items()
    }
    return pa.record_batch(
        {"doc": rows["doc"].take(row_idx[outermost][bounds[:-1]])} | list_columns
    )


def _strip_removed_spans(text: Column) -> Column:
    """Remove the ``removed_bytes`` spans from a text. Slicing by character would rescan the text for every slice."""
    spans = F.col("removed_bytes").cast("array<struct<start: int, end: int>>")

    def concat_kept_slices(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.concat_ws(
            "",
            F.zip_with(
                starts,
                ends,
                lambda a, b: F.substring(data, a + 1, b - a).cast("string"),
            ),
        )

    # Wrap the text in a single-element array so it is cast to binary once rather than once per slice.
    stripped = F.transform(
        F.array(F.make_valid_utf8(text).cast("binary")), concat_kept_slices
    )[0]
    return F.when(spans.isNull(), text).otherwise(stripped)
