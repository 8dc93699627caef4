"""Token alignment between two tokenizers, for cross-vocabulary distillation.

Each text is split into groups at the token boundaries shared by both tokenizers. A link pairs the last token
from each tokenizer in a group. Both tokenizers encode the full text, and an anchor is an offset where both
start a space-prefixed token. Anchors split the two id sequences into windows of roughly one word. A window's
alignment depends only on its ids, so each task computes it once and caches it.

Alignment needs no shuffle. Counting shuffles one row per task and distinct link.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    text_chunk_slices,
)
from wattshed.llm.gap_codes import delta_encode, delta_decode
from wattshed.llm.tokenizer_pair import Encoders, TokenizerPair

ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, groups string, links binary"
LINK_SCORE_SCHEMA = "n_links long, n_best long, count_sum long"
CHUNK_BYTES = 2 << 20
WINDOW_CACHE_SIZE = 200_000


class Tokens(NamedTuple):
    """One tokenizer's ``ids`` for concatenated texts, with the byte ``offsets`` of all token boundaries."""

    ids: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """Lookup tables for decoding and serialising one tokenizer's ids during alignment."""

    def __init__(self, tokens: Sequence[bytes], terminator: str) -> None:
        self.bytes = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens], np.int32)
        self.id_type = np.min_scalar_type(len(tokens))
        # Preformatted ids: the first half end with a comma, the second half with the group terminator.
        self._written = pa.array(
            [
                f"{token_id}{sep}"
                for sep in (",", terminator)
                for token_id in range(len(tokens))
            ]
        )

    def laid_out(self, ids: np.ndarray) -> Tokens:
        return Tokens(ids, lengths_to_bounds(self.lengths[ids]))

    def spelled(self, rows: Sequence[np.ndarray]) -> pa.Array:
        """Decode each row of token ids to bytes."""
        data, offsets = flatten_bytes(self.bytes.take(self.flat(rows)))
        return to_binary_column(
            data, offsets[lengths_to_bounds([len(ids) for ids in rows])]
        )

    def flat(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate(rows, dtype=self.id_type, casting="unsafe")

    def keys(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Pack each sequence of ids into a binary key."""
        return to_binary_column(ids.view(np.uint8), bounds * ids.itemsize)

    def written(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Serialise this tokenizer's ids in each group as text."""
        indices = ids.astype(np.int32)
        indices[bounds[1:] - 1] += len(self.lengths)
        return _concat_row_parts(self._written.take(indices), bounds)


class WindowAligner:
    """Aligns texts, caching the alignments of the ``capacity`` most frequently used windows.

    ``seen`` counts all windows processed so far, and ``aligned`` counts those whose alignment had to be computed.
    """

    def __init__(self, pair: TokenizerPair, capacity: int = WINDOW_CACHE_SIZE) -> None:
        self._pair = pair
        self._encoders = Encoders(pair)
        self._capacity = capacity
        self._a = Vocabulary(pair.a_bytes, "|")
        self._b = Vocabulary(pair.b_bytes, ";")
        self._memo = self._align_windows(
            pa.array([], pa.binary()), pa.array([], pa.binary())
        )
        self._uses = np.zeros(0, np.int64)
        self.seen = self.aligned = 0

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the ``ALIGNMENT_SCHEMA`` columns for a non-empty array of texts."""
        a_rows, b_rows, prefixed = self._tokenise(texts)
        data, text_offsets = flatten_bytes(prefixed)
        a = self._a.laid_out(self._a.flat(a_rows))
        b = self._b.laid_out(self._b.flat(b_rows))
        a_anchors, b_anchors = _shared_offsets(a, b, np.append(data == 0x20, True))
        windows = self._look_up(
            self._a.keys(a.ids, a_anchors), self._b.keys(b.ids, b_anchors)
        )
        bounds = np.searchsorted(a.offsets[a_anchors], text_offsets)
        links, link_bounds = flatten_lists(windows["links"])
        links = links.copy()
        link_bounds = link_bounds[bounds]
        for start, end in zip(link_bounds.tolist(), link_bounds[1:].tolist()):
            links[start:end].sort()
        return {
            "n_a": np.diff(a_anchors[bounds]),
            "n_b": np.diff(b_anchors[bounds]),
            "n_groups": np.diff(link_bounds),
            "groups": pc.ascii_rtrim(
                _concat_row_parts(windows["groups"], bounds).view(pa.string()), ";"
            ),
            "links": delta_encode(links, link_bounds),
        }

    def _tokenise(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], list[np.ndarray], pa.Array]:
        """Return both tokenizers' ids and the space-prefixed bytes they decode to.

        All three are empty for a text that is null, is empty or does not round-trip through both tokenizers.
        """
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        decoded = [text.decode(errors="replace") for text in raw]
        prefixed = pa.array([b" " + text for text in raw])
        a_rows = list(map(self._encoders.a_ids, decoded))
        b_rows = list(map(self._encoders.b_ids, decoded))
        round_trips = pc.and_(
            pc.equal(self._a.spelled(a_rows), prefixed),
            pc.equal(self._b.spelled(b_rows), prefixed),
        )
        has_tokens = pc.and_(round_trips, pc.not_equal(prefixed, b" "))
        for row in pc.indices_nonzero(pc.invert(has_tokens)).to_pylist():
            a_rows[row], b_rows[row] = a_rows[row][:0], b_rows[row][:0]
        return a_rows, b_rows, pc.if_else(has_tokens, prefixed, b"")

    def _look_up(self, a_keys: pa.Array, b_keys: pa.Array) -> pa.RecordBatch:
        """Return (groups, links) for each window, computing alignments only for distinct cache misses."""
        n_cached = len(self._memo)
        # Dictionary codes are assigned in order of first appearance, so a cached key's code is its row index.
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._memo["key"], self._key(a_keys, b_keys)])
        )
        codes = encoded.indices.to_numpy()[n_cached:]
        misses = np.flatnonzero(
            np.diff(
                np.maximum.accumulate(np.maximum(codes, n_cached - 1)),
                prepend=n_cached - 1,
            )
        )
        self._memo = pa.concat_batches(
            [self._memo, self._align_windows(a_keys.take(misses), b_keys.take(misses))]
        )
        self._uses = np.bincount(codes, minlength=len(self._memo)) + np.pad(
            self._uses, (0, len(misses))
        )
        self.seen, self.aligned = self.seen + len(codes), self.aligned + len(misses)
        windows = self._memo.select(["groups", "links"]).take(codes)
        if len(self._memo) > self._capacity:
            most_used = np.sort(
                np.argpartition(-self._uses, self._capacity)[: self._capacity]
            )
            self._memo, self._uses = self._memo.take(most_used), self._uses[most_used]
        return windows

    def _key(self, a_keys: pa.Array, b_keys: pa.Array) -> pa.Array:
        """Build cache keys by concatenating both id sequences with a separator that is not a valid A id."""
        return pc.binary_join_element_wise(
            a_keys, b_keys, b"\xff" * self._a.id_type.itemsize
        )

    def _align_windows(self, a_keys: pa.Array, b_keys: pa.Array) -> pa.RecordBatch:
        a = self._a.laid_out(flatten_bytes(a_keys)[0].view(self._a.id_type))
        b = self._b.laid_out(flatten_bytes(b_keys)[0].view(self._b.id_type))
        a_bounds, b_bounds = _shared_offsets(a, b)
        groups = pc.binary_join_element_wise(
            self._a.written(a.ids, a_bounds), self._b.written(b.ids, b_bounds), b""
        )
        links = self._pair.link_numbers(
            a.ids[a_bounds[1:] - 1], b.ids[b_bounds[1:] - 1]
        ).astype(np.int32)
        bounds = np.searchsorted(a_bounds, flatten_bytes(a_keys)[1] // a.ids.itemsize)
        alignments = {
            "groups": _concat_row_parts(groups, bounds),
            "links": to_list_column(links, bounds),
        }
        return pa.record_batch({"key": self._key(a_keys, b_keys)} | alignments)


def align_tokens(
    docs: DataFrame, pair: TokenizerPair, *, cache_size: int = WINDOW_CACHE_SIZE
) -> DataFrame:
    """Align each row of ``docs`` (doc_id, text), returning (doc_id, n_a, n_b, n_groups, groups, links).

    ``groups`` holds all ids from both tokenizers in the format ``a1,a2|b1;a3|b2,b3``; ``parse_groups`` converts it
    to arrays. ``links`` holds the text's sorted, delta-encoded link ids, used by ``count_links`` and ``score_links``.

    Both tokenizers encode the text with a leading space, without truncation or special tokens. A text that is null,
    is empty or does not round-trip through both tokenizers gets zero counts and empty groups and links. Duplicate
    rows get identical alignments, ``doc_id`` may be null, other columns are ignored, and empty input produces empty
    output. ``cache_size`` limits the windows cached per task to bound memory use and does not affect the result.
    """
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(vars(pair))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES)
        ):
            aligner = aligner or WindowAligner(
                TokenizerPair(**broadcast_pair.value), cache_size
            )
            yield pa.record_batch(
                {"doc_id": rows["doc_id"]} | aligner.align(rows["text"])
            )

    texts = docs.select("doc_id", "text").toDF("doc_id", "text")
    return texts.mapInArrow(
        align_partition,
        StructType([texts.schema[0], *StructType.fromDDL(ALIGNMENT_SCHEMA)]),
    )


def parse_groups(groups: Column | str) -> Column:
    """Parse serialised groups into an ``array<struct<a: array<int>, b: array<int>>>``."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.substring_index(group, "|", side), ",").cast("array<int>")

    parts = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        parts,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def count_links(alignments: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the links for each pair of token ids in ``alignments``, returning (a_id, b_id, count, is_best).

    ``is_best`` flags the highest count for each ``b_id``, including ties. Input rows are not deduplicated.
    """
    broadcast_links = alignments.sparkSession.sparkContext.broadcast(pair.links)
    b_vocab_size = len(pair.b_bytes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_links.value), np.int64)
        for link_ids, _ in (
            chunk for batch in batches for chunk in _unpack_links(batch["links"])
        ):
            counts += np.bincount(link_ids, minlength=len(counts))
        a_id, b_id = np.divmod(broadcast_links.value[counts > 0], b_vocab_size)
        yield pa.record_batch({"a_id": a_id, "b_id": b_id, "count": counts[counts > 0]})

    partial_counts = alignments.select("links").mapInArrow(
        count_partition, "a_id long, b_id long, count long"
    )
    totals = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return totals.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    alignments: DataFrame, counts: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Add each row's number of links (``n_links``), best links (``n_best``) and sum of link counts (``count_sum``).

    ``counts`` is the output of ``count_links`` for this or another corpus; missing links have a count of 0.
    It has at most ``len(pair.links)`` rows, so it is broadcast. Existing columns with these names are overwritten.
    """
    table = counts.toArrow()
    link_ids = pair.link_numbers(table["a_id"].to_numpy(), table["b_id"].to_numpy())
    link_stats = np.zeros((2, len(pair.links)), np.int64)
    link_stats[:, link_ids] = table["is_best"].to_numpy(), table["count"].to_numpy()
    broadcast_stats = alignments.sparkSession.sparkContext.broadcast(link_stats)
    column_names = StructType.fromDDL(LINK_SCORE_SCHEMA).names

    @F.arrow_udf(LINK_SCORE_SCHEMA)
    def compute_scores(links: pa.Array) -> pa.Array:
        sums = [
            np.diff(
                [
                    bounds,
                    *(
                        lengths_to_bounds(values[link_ids])[bounds]
                        for values in broadcast_stats.value
                    ),
                ]
            )
            for link_ids, bounds in _unpack_links(links)
        ]
        return pa.StructArray.from_arrays(list(np.hstack(sums)), column_names)

    scores = compute_scores("links")
    return alignments.withColumns({name: scores[name] for name in column_names})


def _shared_offsets(
    a: Tokens, b: Tokens, is_allowed: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Find the allowed token boundaries shared by both tokenisations, as indices into each one's ``offsets``."""
    is_a_boundary, is_b_boundary = np.zeros((2, a.offsets[-1] + 1), bool)
    is_a_boundary[a.offsets] = is_b_boundary[b.offsets] = True
    is_shared = is_a_boundary & is_b_boundary & is_allowed
    return np.flatnonzero(is_shared[a.offsets]), np.flatnonzero(is_shared[b.offsets])


def _concat_row_parts(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each row's parts into a single binary value."""
    data, offsets = flatten_bytes(parts)
    return to_binary_column(data, offsets[bounds])


def _unpack_links(links: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        delta_decode(links[chunk]) for chunk in text_chunk_slices(links, CHUNK_BYTES)
    )
