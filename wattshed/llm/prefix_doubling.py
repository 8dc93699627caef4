"""Distributed prefix doubling over a corpus partitioned into blocks.

A position's rank identifies the first h bytes of its suffix. Sorting all positions by the pair
(rank[i], rank[i + h]) gives ranks for 2h bytes, and so on up to the window length (Manber and
Myers, 1993). A window is discarded as soon as any part of it is unique (Dementiev et al., 2008).

Only equality matters here, so a rank is the earliest position with the same bytes, and pairs are
sorted by hash, which avoids skew. This definition of rank has two further benefits. The final ranks
show directly whether a window has an earlier occurrence. And a pair (r, r + h) needs no sorting,
because the match at r simply extends; this covers nearly every pair inside a long duplicate span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    lengths_to_bounds,
    byte_masks,
    distinct,
    sliding_uint64,
    to_list_column,
    mix64,
    concat_ranges,
    run_bounds,
)
from wattshed.llm.frames import cogroup_by_keys
from wattshed.llm.parcels import (
    DIRECT_ROUTE,
    PARCEL_SCHEMA,
    ShuffleRoute,
    address_count,
    make_records,
    unpack_records,
)
from wattshed.llm.scratch import ScratchDir

BLOCK_SCHEMA = (
    "address long, bytes long, windows long, live binary, data binary, starts array<long>, lengths array<long>, "
    "origins array<long>, limits array<long>, run_lengths array<long>, run_shifts array<long>"
)
REPLY_DTYPE = np.dtype([("offset", "<u4"), ("shift", "<i8")])
UNIQUE = -1
# Bytes are hashed in batches of this size so that they stay in the CPU cache.
HASH_BATCH_SIZE = 12_000
# Odd factors for multiplicative hashes, whose high bits are well distributed.
HASH_FACTORS = mix64(np.arange(32)) | np.uint64(1)


@dataclass(frozen=True)
class Block:
    """Concatenated text segments, starting from the corpus position ``address``.

    Each segment has a start position in the corpus and a length. Its origin is where its text starts, and
    its limit is where the documents with smaller ids end. ``live`` is a per-byte mask of whether the window
    starting there is still a duplicate candidate. A block holds either the raw bytes or their ranks.
    """

    address: int
    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray
    limits: np.ndarray
    live: np.ndarray
    data: np.ndarray | None = None
    ranks: np.ndarray | None = None

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch, row: int = 0) -> Block:
        """Deserialize a block from a ``BLOCK_SCHEMA`` row."""
        list_columns = (
            "starts",
            "lengths",
            "origins",
            "limits",
            "run_lengths",
            "run_shifts",
        )
        *segments, run_lengths, run_shifts = (
            batch[name][row].values.to_numpy() for name in list_columns
        )
        live, data = (
            np.frombuffer(batch[name][row].as_buffer(), np.uint8)
            for name in ("live", "data")
        )
        live = np.unpackbits(live, count=batch["bytes"][row].as_py()).view(bool)
        block = cls(batch["address"][row].as_py(), *segments, live)
        if len(data):
            return replace(block, data=data)
        return replace(
            block, ranks=block.positions() - np.repeat(run_shifts, run_lengths)
        )

    def row(self) -> pa.Table:
        """Serialize to one row, or none if no window is live. Ranks are stored as run-length encoded shifts."""
        shifts = (
            np.zeros(0, np.int64)
            if self.ranks is None
            else self.positions() - self.ranks
        )
        runs = run_bounds(shifts)
        scalars = {
            "address": self.address,
            "bytes": len(self.live),
            "windows": np.count_nonzero(self.live),
        }
        scalars |= {
            "live": np.packbits(self.live).tobytes(),
            "data": b"" if self.data is None else self.data.tobytes(),
        }
        arrays = {
            "starts": self.starts,
            "lengths": self.lengths,
            "origins": self.origins,
            "limits": self.limits,
        }
        arrays |= {"run_lengths": np.diff(runs), "run_shifts": shifts[runs[:-1]]}
        columns = {name: [value] for name, value in scalars.items()}
        columns |= {
            name: to_list_column(items, np.array([0, len(items)]))
            for name, items in arrays.items()
        }
        return pa.table(columns).slice(0, int(self.live.any()))

    def positions(self) -> np.ndarray:
        """Return the corpus position of each byte."""
        return concat_ranges(self.starts, self.lengths)

    def per_byte(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Look up the per-segment value for each byte in ``indices``, which must be ascending."""
        return np.repeat(
            values, np.diff(np.searchsorted(indices, lengths_to_bounds(self.lengths)))
        )

    def positions_of(self, indices: np.ndarray) -> np.ndarray:
        """Convert ascending byte ``indices`` within the block to corpus positions."""
        return indices + self.per_byte(
            self.starts - lengths_to_bounds(self.lengths)[:-1], indices
        )

    def trimmed(self, window: int) -> Block:
        """Return a block with only the bytes covered by live windows."""
        covered = np.flatnonzero(
            _propagate_flags(self.live, doubling_offsets(1, window))
        )
        positions = self.positions_of(covered)
        runs = run_bounds(positions - np.arange(len(covered)))
        origins, limits = (
            self.per_byte(values, covered[runs[:-1]])
            for values in (self.origins, self.limits)
        )
        live, data, ranks = (
            None if values is None else values[covered]
            for values in (self.live, self.data, self.ranks)
        )
        return Block(
            self.address,
            positions[runs[:-1]],
            np.diff(runs),
            origins,
            limits,
            live,
            data,
            ranks,
        )


@dataclass(frozen=True)
class ScreeningStep:
    """A cheap prefilter that discards most unique windows and never discards a duplicate.

    Equal windows have the same minimum hash over their substrings of ``anchor`` bytes. Adjacent windows
    usually share that hash, so one key covers about ten of them (winnowing; Schleimer et al., 2003). The key's
    shuffle address plus 32 bits is enough, since a collision only passes a few extra windows to the next step.
    """

    window: int
    anchor: int
    layout = np.dtype([("key", "<u4"), ("offset", "<u4")])

    def expected_keys(self) -> Column:
        return F.col("windows") * 2 / (self.window - self.anchor + 2) + F.size("starts")

    def keys(self, block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the start index and key of each run of live windows that share a minimum hash."""
        words = sliding_uint64(block.data, self.window)
        run_starts = []
        keys = []
        for start in range(0, len(block.data), HASH_BATCH_SIZE):
            live = block.live[start : start + HASH_BATCH_SIZE]
            min_hashes = _fingerprints(
                words[start : start + len(live) + self.window], self.anchor
            )
            for offset in doubling_offsets(1, self.window - self.anchor + 1):
                min_hashes = np.minimum(min_hashes[:-offset], min_hashes[offset:])
            runs = run_bounds(min_hashes[: len(live)], live)[:-1]
            runs = runs[live[runs]]
            run_starts.append(start + runs)
            keys.append(min_hashes[runs])
        return np.concatenate(run_starts), [mix64(np.concatenate(keys))]

    def advance(self, block: Block, indices: np.ndarray, ranks: np.ndarray) -> Block:
        is_candidate = np.repeat(
            np.append(False, ranks != UNIQUE),
            np.diff(indices, prepend=0, append=len(block.live)),
        )
        return replace(block, live=block.live & is_candidate).trimmed(self.window)


@dataclass(frozen=True)
class DoublingStep:
    """A step that extends ranks from ``length`` bytes to twice as many, capped at the window length.

    The first doubling step uses the raw bytes at each position (at most eight) as the initial rank.
    """

    window: int
    length: int
    layout = np.dtype([("rank", "<u8"), ("next_rank", "<u8"), ("offset", "<u4")])

    def expected_keys(self) -> Column:
        offset = min(self.length, self.window - self.length)
        num_substrings = F.col("bytes") - F.size("starts").cast("long") * (
            self.length + offset - 1
        )
        num_boundary_keys = (
            F.nullif(F.size("run_lengths"), F.lit(0)).cast("long") * offset
        )
        return F.least(num_substrings, num_boundary_keys)

    def keys(self, block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the byte indices that must be sorted to rerank the live windows, and their rank pairs."""
        offset, *remaining_offsets = doubling_offsets(self.length, self.window) or [0]
        needs_rank = _propagate_flags(block.live, remaining_offsets)
        if block.ranks is None:
            ranks = sliding_uint64(block.data) & byte_masks(self.length)
        else:
            ranks = block.ranks.view(np.uint64)
            needs_rank[:-offset] &= ranks[offset:] - ranks[:-offset] != offset
        indices = np.flatnonzero(needs_rank)
        return indices, [ranks.take(indices), ranks[offset:].take(indices)]

    def advance(self, block: Block, indices: np.ndarray, ranks: np.ndarray) -> Block:
        new_ranks = block.positions() if block.ranks is None else block.ranks.copy()
        is_unique = ranks == UNIQUE
        new_ranks[indices[~is_unique]] = ranks[~is_unique]
        drop_mask = np.zeros(len(block.live), bool)
        drop_mask[indices[is_unique]] = True
        drop_mask = _propagate_flags(
            drop_mask[::-1], doubling_offsets(self.length, self.window)[1:]
        )[::-1]
        return replace(
            block, live=block.live & ~drop_mask, data=None, ranks=new_ranks
        ).trimmed(self.window)


def doubling_offsets(length: int, target_length: int) -> list[int]:
    """Return the offset between the two halves at each step up to ``target_length``; the last halves may overlap."""
    offsets = []
    while length < target_length:
        offsets.append(min(length, target_length - length))
        length += offsets[-1]
    return offsets


def rank_windows(
    blocks: DataFrame,
    window: int,
    seed_bytes: int,
    shuffle_bytes: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Rank each live window by its full content. ``blocks`` must hold raw bytes and be stored in ``scratch``."""
    seed_bytes = min(seed_bytes, window)
    lengths = seed_bytes + lengths_to_bounds(doubling_offsets(seed_bytes, window)[:-1])
    for step in (
        ScreeningStep(window, max(window * 13 // 20, 1)),
        *(DoublingStep(window, int(length)) for length in lengths),
    ):
        blocks = _rerank(blocks, step, shuffle_bytes, scratch)
    return blocks


def _rerank(
    blocks: DataFrame,
    step: ScreeningStep | DoublingStep,
    shuffle_bytes: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Sort one step's keys in passes of about ``shuffle_bytes`` each, then apply the new ranks to the blocks."""
    num_keys, num_blocks = (
        blocks.agg(F.sum(step.expected_keys()), F.count("*")).fillna(0).first()
    )
    num_passes = int(num_keys * step.layout.itemsize // shuffle_bytes) + 1
    key_route = ShuffleRoute(
        address_count(num_keys / num_passes), num_keys / num_passes
    )
    reply_route = ShuffleRoute(num_blocks, num_keys / num_passes)

    def run_pass(turn: int) -> DataFrame:
        emitted = blocks.mapInArrow(
            lambda batches: _emit_keys(batches, step, key_route, turn, num_passes),
            PARCEL_SCHEMA,
        )
        grouped = key_route.delivered(emitted).groupBy("address")
        replies = grouped.applyInArrow(
            lambda parcels: _resolve_duplicate_keys(parcels, step.layout, reply_route),
            PARCEL_SCHEMA,
        )
        return scratch.store(
            reply_route.delivered(replies)
            .groupBy("address")
            .applyInArrow(_merge_replies, PARCEL_SCHEMA)
        )

    pass_results = [run_pass(turn) for turn in range(num_passes)]
    reranked = scratch.store(
        cogroup_by_keys(
            blocks, reduce(DataFrame.union, pass_results), "address"
        ).applyInArrow(
            lambda block, reply_parcels: _apply_ranks(
                Block.read(block), reply_parcels, step
            ).row(),
            BLOCK_SCHEMA,
        )
    )
    scratch.discard(blocks, *pass_results)
    return reranked


def _emit_keys(
    batches: Iterator[pa.RecordBatch],
    step: ScreeningStep | DoublingStep,
    route: ShuffleRoute,
    turn: int,
    num_passes: int,
) -> Iterator[pa.RecordBatch]:
    """Emit the keys for pass ``turn``, keeping only each key's first occurrence per block to avoid hot keys."""
    for block in (
        Block.read(batch, row) for batch in batches for row in range(len(batch))
    ):
        indices, keys = step.keys(block)
        receivers = _hashes(keys)
        receivers >>= 32
        receivers *= num_passes * route.receivers
        receivers >>= 32
        selected = np.flatnonzero(
            (receivers >= turn * route.receivers)
            & (receivers < (turn + 1) * route.receivers)
        )
        keys, offsets = [column[selected] for column in keys], block.positions_of(
            indices[selected]
        ) - block.address
        order, group_bounds = _sort_and_group_keys(keys)
        first_indices = order[group_bounds[:-1]]
        records = make_records(
            step.layout, *[column[first_indices] for column in (*keys, offsets)]
        )
        yield from route.pack(
            records, receivers[selected[first_indices]], block.address
        ).to_batches()


def _resolve_duplicate_keys(
    parcels: pa.Table, dtype: np.dtype, route: ShuffleRoute
) -> pa.Table:
    """Reply to each sender of a duplicate key with the distance back to the key's earliest position."""
    records, senders = unpack_records(parcels, dtype)
    positions = senders + records["offset"]
    order, group_bounds = _sort_and_group_keys(
        [records[name].astype(np.uint64) for name in dtype.names[:-1]]
    )
    sizes = np.diff(group_bounds)
    ranks = np.empty(len(records), np.int64)
    ranks[order] = np.repeat(
        np.where(sizes > 1, positions[order[group_bounds[:-1]]], UNIQUE), sizes
    )
    duplicates = np.flatnonzero(ranks != UNIQUE)
    replies = make_records(
        REPLY_DTYPE,
        records["offset"][duplicates],
        positions[duplicates] - ranks[duplicates],
    )
    return route.pack(replies, senders[duplicates], parcels["address"][0].as_py())


def _merge_replies(parcels: pa.Table) -> pa.Table:
    """Merge a block's replies into one parcel. Sorting and delta-encoding the offsets greatly improves compression."""
    replies, _ = unpack_records(parcels, REPLY_DTYPE)
    replies = replies.take(
        _sort_by_high_bits(replies["offset"].astype(np.uint64) << 32)[1]
    )
    replies["offset"] = np.diff(replies["offset"], prepend=0)
    return DIRECT_ROUTE.pack(
        replies, np.full(len(replies), parcels["address"][0].as_py()), 0
    )


def _apply_ranks(
    block: Block, reply_parcels: pa.Table, step: ScreeningStep | DoublingStep
) -> Block:
    """Rerank a block. A key with no reply is unique unless it occurs in multiple documents within the block."""
    indices, keys = step.keys(block)
    positions = block.positions_of(indices)
    limits = block.per_byte(block.limits, indices)
    ranks = np.full(len(indices), UNIQUE)
    for payload in reply_parcels["records"]:
        replies = np.frombuffer(payload.as_buffer(), REPLY_DTYPE)
        reply_positions = block.address + np.cumsum(replies["offset"], dtype=np.int64)
        ranks[np.searchsorted(positions, reply_positions)] = (
            reply_positions - replies["shift"]
        )
    order, group_bounds = _sort_and_group_keys(keys)
    duplicates = np.flatnonzero(np.diff(group_bounds) > 1)
    starts = group_bounds[duplicates]
    sizes = group_bounds[duplicates + 1] - group_bounds[duplicates]
    first_indices = order[starts]
    last_indices = order[starts + sizes - 1]
    is_local_duplicate = (ranks[first_indices] == UNIQUE) & (
        limits[first_indices] != limits[last_indices]
    )
    ranks[order[concat_ranges(starts, sizes)]] = np.repeat(
        np.where(is_local_duplicate, positions[first_indices], ranks[first_indices]),
        sizes,
    )
    return step.advance(block, indices, ranks)


def _sort_and_group_keys(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by hash, then value, and the bounds of each group of equal keys."""
    hashes, order = _sort_by_high_bits(_hashes(keys))
    group_bounds = run_bounds(hashes)
    # Keys with different hashes cannot be equal, so only fetch and compare adjacent keys with the same hash.
    ties = np.flatnonzero(hashes[1:] == hashes[:-1])
    left, right = order[ties], order[ties + 1]
    keys_differ = reduce(
        np.logical_or, [column[left] != column[right] for column in keys]
    )
    if len(collisions := distinct(hashes[ties[keys_differ]])):
        starts = np.searchsorted(hashes, collisions)
        to_sort = concat_ranges(
            starts, np.searchsorted(hashes, collisions, "right") - starts
        )
        order[to_sort] = order[to_sort][
            np.lexsort((*[column[order[to_sort]] for column in keys], hashes[to_sort]))
        ]
        group_bounds = run_bounds(*[column[order] for column in keys])
    return order, group_bounds


def _sort_by_high_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clear the values' low bits, stably sort them in place, and return them with their original indices.

    Sorting integers is several times faster than an argsort, so the index is packed into those low bits.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    order = np.arange(len(values), dtype=np.uint64)
    values &= ~index_mask
    values |= order
    values.sort()
    np.bitwise_and(values, index_mask, out=order)
    values ^= order
    return values, order.view(np.int64)


def _hashes(keys: Sequence[np.ndarray]) -> np.ndarray:
    hashes = keys[0] * HASH_FACTORS[0]
    for column, factor in zip(keys[1:], HASH_FACTORS[1:]):
        hashes += column * factor
    return hashes


def _fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, given the output of ``sliding_uint64``."""
    hashes = (words if length >= 8 else words & byte_masks(length)) * HASH_FACTORS[0]
    for offset, factor in zip(doubling_offsets(8, length), HASH_FACTORS[1:]):
        hashes = hashes[:-offset] * factor + hashes[offset:]
    return hashes


def _propagate_flags(flags: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return a copy of ``flags`` with each set flag propagated forward by every subset sum of ``offsets``."""
    flags = flags.copy()
    for offset in offsets:
        flags[offset:] |= flags[:-offset]
    return flags
