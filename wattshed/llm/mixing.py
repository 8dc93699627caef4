"""Build a training data mix by sampling each source in proportion to a target weight.

Each source's words are concatenated and split into fixed-length blocks. For every output shard, a
multinomial draw determines how many slots each source fills. A source's n-th slot is mapped to a block
by a pseudorandom permutation of its block numbers, which changes every epoch, and blocks are joined
to slots on source and block number. Permutations are computed on demand rather than stored. Each join
key identifies a single block, so a source that dominates the corpus does not skew the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import mix64, concat_ranges
from wattshed.llm.frames import unwrap_rows, with_cumulative_offset, wrap_rows
from wattshed.llm.words import WHITESPACE_CHARS, WORD_PATTERN
from wattshed.operators.joins import join_null_safe
from wattshed.workspace import checkpoint

# Sources are collected to the driver to compute targets, so inputs with more than this many are rejected.
MAX_SOURCES = 100_000
# Number of shards sampled together by one task, from their proportional share of each source.
SHARDS_PER_DRAW = 64
FEISTEL_STEPS = 6
SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, n_words long"
)


@dataclass(frozen=True)
class Mix:
    """A sampled training mix, readable as packed blocks, texts or usage statistics.

    ``layout`` has one row per input row. ``pieces`` has one row per document span assigned to a slot,
    covering ``length`` words from the zero-based word offset ``first``.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) for each input row.

        ``taken`` is the number of words sampled, including repeats.
        """
        sampled_counts = self.pieces.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        return self.layout.join(sampled_counts, "row_no", "left").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks as (shard, slot, source, epoch, words).

        Only a source's last block and its last slot can be partial.
        """
        pieces_by_doc = self.pieces.groupBy("doc").agg(
            F.collect_list(
                F.struct("shard", "slot", "epoch", "start", "first", "length")
            ).alias("pieces")
        )
        tokenised = (
            self._rows()
            .join(pieces_by_doc, "doc")
            .select(
                "row.source", "pieces", _extract_matches(WORD_PATTERN).alias("words")
            )
        )
        pieces_with_words = F.transform(
            "pieces",
            lambda piece: piece.withField("words", _slice_words(F.col("words"), piece)),
        )
        return (
            tokenised.select("source", F.inline(pieces_with_words))
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("start", "words")))["words"]
                ).alias("words")
            )
        )

    def texts(self) -> DataFrame:
        """Return each input row once per ``epoch`` in which any of its words are sampled.

        ``text`` holds the words sampled in that epoch, with their trailing whitespace. ``places`` lists their
        positions in the mix, in text order. Each entry covers ``length`` words in a ``slot`` of a ``shard``, and
        ``start`` orders the spans within a slot. Input columns pass through unless an output column replaces them.
        """
        pieces_by_epoch = self.pieces.groupBy("doc", "row_no", "epoch").agg(
            F.sort_array(
                F.collect_list(F.struct("first", "length", "shard", "slot", "start"))
            ).alias("pieces"),
            (F.sum("length") == F.max("size")).alias("is_whole"),
        )
        joined = self._rows().join(pieces_by_epoch, "doc")
        joined = joined.withColumn(
            "words",
            F.when(
                ~F.col("is_whole"),
                _extract_matches(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"),
            ),
        )
        partial_text = F.array_join(
            F.flatten(
                F.transform("pieces", lambda piece: _slice_words(F.col("words"), piece))
            ),
            "",
        )
        text = F.when(F.col("words").isNull(), F.col("row.text")).otherwise(
            partial_text
        )
        positions = F.transform("pieces", lambda piece: piece.dropFields("first"))
        return unwrap_rows(joined, text=text, epoch=F.col("epoch"), places=positions)

    def _rows(self) -> DataFrame:
        return wrap_rows(self.docs, doc=_document_key(self.docs)).dropDuplicates(
            ["doc"]
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample a mix with ``total_share`` times the word count of ``docs`` (doc_id, text, source, ...).

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is cycled
    over the sources in code point order. Null is treated as its own source and sorts last.
    Each source's target is capped at ``max_epochs`` times its size (see ``allocate_source_targets``) and
    rounded down to a whole word. No word is repeated until its entire source has been sampled.

    Null, empty and blank texts have size 0 and are never sampled. Duplicate rows and rows with a null id
    are treated like any others. Empty input produces an empty mix. The result is deterministic for the same
    rows and ``seed``, regardless of row order or partitioning. Long texts span multiple blocks.
    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` distinct sources.
    """
    if min(total_share, max_epochs) < 0 or min(block_words, shard_blocks) < 1:
        raise ValueError(
            "shares must not be negative, and blocks and shards must not be empty"
        )
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = checkpoint(
        docs.select(
            _document_key(docs).alias("doc"), "source", word_count.alias("size")
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        sources.orderBy(F.col("source").asc_nulls_last())
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; merge them into groups that share a weight"
        )

    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    source_weights = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = allocate_source_targets(
        sizes,
        [weight for _, weight in zip(names, source_weights)],
        total_share,
        max_epochs,
    )
    sources = sources.append_column(
        "source_no", pa.array(range(len(names)), pa.int64())
    )
    sources = sources.append_column(
        "target", pa.array(map(float, targets), pa.float64())
    )

    with_targets = join_null_safe(
        doc_sizes, F.broadcast(spark.createDataFrame(sources)), ["source"]
    )
    with_sort_key = with_targets.withColumn("turn", F.xxhash64("doc", F.lit(seed)))
    layout = with_cumulative_offset(
        with_sort_key, ["source_no"], ["turn"], F.col("size")
    ).drop("turn", "group_size")
    layout = checkpoint(layout.withColumn("row_no", F.monotonically_increasing_id()))

    target_words = np.array([int(target) for target in targets], np.int64)
    schedule = BlockSchedule(
        np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    # Force a sort-merge join: Spark would underestimate the slots from the small input range and broadcast them.
    slots = (
        spark.range(schedule.draws)
        .mapInArrow(schedule.slots, SLOT_SCHEMA)
        .hint("merge")
    )
    spanned_blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    piece_end = F.least(F.col("start") + F.col("size"), block_start + F.col("n_words"))
    pieces = (
        layout.filter("size > 0")
        .select(
            "doc",
            "row_no",
            "source_no",
            "start",
            "size",
            F.explode(spanned_blocks).alias("block"),
        )
        .join(slots, ["source_no", "block"])
        .withColumns(
            {"first": piece_start - F.col("start"), "length": piece_end - piece_start}
        )
        .filter("length > 0")
    )
    return Mix(docs, layout, pieces)


def allocate_source_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate the word budget across sources by weight, redistributing any excess over a source's cap.

    If every source with a nonzero weight reaches its cap, the targets can sum to less than the budget.
    """
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of 0 or more")
    caps = [Fraction(str(max_epochs)) * size for size in sizes]
    source_weights = {
        source: Fraction(str(weight)) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(str(total_share)) * sum(sizes)
    remaining_weight = sum(source_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        source_weights, key=lambda source: caps[source] / source_weights[source]
    ):
        targets[source] = min(
            caps[source], remaining_words * source_weights[source] / remaining_weight
        )
        remaining_words -= targets[source]
        remaining_weight -= source_weights[source]
    return targets


class BlockSchedule:
    """Assigns source blocks to shard slots, given each source's size and target word count."""

    def __init__(
        self,
        sizes: np.ndarray,
        targets: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self.sizes = np.maximum(sizes, 1)
        self.goals = targets
        self.block_words = block_words
        self.seed = seed
        self.blocks = -(-self.sizes // block_words)
        full_epochs, remainder = np.divmod(targets, self.sizes)
        self.quotas = (full_epochs * self.blocks - (-remainder // block_words)).tolist()
        self.shards = -(-sum(self.quotas) // shard_blocks)
        self.draws = -(-self.shards // SHARDS_PER_DRAW)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for the given draw ids, one batch per shard."""
        for draw_id in (
            draw_id for batch in batches for draw_id in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([self.seed % 2**64, draw_id])
            shards = range(
                draw_id * SHARDS_PER_DRAW,
                min((draw_id + 1) * SHARDS_PER_DRAW, self.shards),
            )
            used = self._slots_before(shards.start)
            limit = self._slots_before(shards.stop)
            for shard in shards:
                remaining = limit - used
                counts = _capped_multinomial(
                    rng, remaining.sum() // (shards.stop - shard), remaining
                )
                source = np.repeat(np.arange(len(counts)), counts)
                positions = {
                    "shard": np.full(len(source), shard),
                    "slot": rng.permutation(len(source)),
                }
                yield pa.record_batch(
                    {
                        **positions,
                        "source_no": source,
                        **self._contents(source, concat_ranges(used, counts)),
                    }
                )
                used += counts

    def _slots_before(self, shard: int) -> np.ndarray:
        return np.array(
            [quota * shard // self.shards for quota in self.quotas], np.int64
        )

    def _contents(self, source: np.ndarray, turn: np.ndarray) -> dict[str, np.ndarray]:
        """Map each per-source slot index in ``turn`` to its epoch, block number and word count.

        A source's partial block comes last in every epoch.
        """
        size = self.sizes[source]
        full_blocks = self.sizes[source] // self.block_words
        epoch, index = np.divmod(turn, self.blocks[source])
        block, is_full = index.copy(), index < full_blocks
        keys = mix64(
            mix64(mix64(source) ^ np.uint64(self.seed % 2**64)) ^ epoch.view(np.uint64)
        )
        block[is_full] = permute_indices(
            index[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(size, self.goals[source] - epoch * size)
            - index * self.block_words
        )
        return {
            "epoch": epoch,
            "block": block,
            "n_words": np.minimum(remaining_words, self.block_words),
        }


def permute_indices(
    index: np.ndarray, count: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` defined by its key.

    Uses cycle walking: a Feistel network permutes the range up to the next power of four and is reapplied to
    any out-of-range result (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = ((np.frexp(count)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(FEISTEL_STEPS):
            key = mix64(key)
            left, right = right, left ^ (mix64(right ^ key) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending].view(np.int64) >= count[pending]]
    return result.view(np.int64)


def _capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted by and capped at ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while unassigned := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _document_key(docs: DataFrame) -> Column:
    """Build a key from ``doc_id`` and a content hash to distinguish rows that differ in any column."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in sorted(docs.columns)]
    content_hash = F.xxhash64(
        *[
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        ]
    )
    return F.struct("doc_id", content_hash.alias("content"))


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("row.text", F.lit(pattern), 0)


def _slice_words(words: Column, piece: Column) -> Column:
    return F.slice(words, (piece["first"] + 1).cast("int"), piece["length"].cast("int"))
