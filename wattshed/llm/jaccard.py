"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical texts and count shingle frequencies. Drop sets with too many unique shingles
   to reach the threshold, and sort the shingles of the remaining sets by ascending frequency.
2. Bucket sets into tiles by MinHash and self-join each tile. If a bucket spans several tiles, replicate
   its most typical set to all of them. Each group's leader advances to the next MinHash round.
   This connects large groups of near-duplicates in linear time, but may miss links.
3. Pack small groups into shared tiles and build a global inverted index of tiles rather than sets. Each
   set probes the index using prefix, length and positional filtering, and is shuffled once to each
   candidate tile, regardless of how many candidates it has there. This finds every link missed in step 2.

All links are found by set-relation skipping in ``skip_index``. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from wattshed.llm.arrays import (
    lengths_to_bounds,
    to_list_column,
    mix64,
    run_bounds,
    single,
    text_chunk_slices,
)
from wattshed.llm.frames import (
    block_counts,
    cogroup_by_keys,
    digest,
    replicate_across_salts,
    salt_rows,
    find_connected_components,
    tiles,
    with_cumulative_offset,
)
from wattshed.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRoute,
    address_count,
    make_records,
    unpack_records,
)
from wattshed.llm.scratch import ScratchDir
from wattshed.llm.skip_index import TokenSets, SkipIndex
from wattshed.llm.words import SHINGLE_BITS, shingle_sets
from wattshed.operators.components import relabel
from wattshed.operators.joins import broadcast_if_small
from wattshed.workspace import checkpoint

BLOCK_BYTES = 2 << 20
CHUNK_BYTES = 1 << 17
BYTES_PER_WORD = 6
# Run another MinHash round if the previous one added at least this many members to any group.
MERGE_THRESHOLD = 16
# Per-set overhead added to the token count, which also limits the number of small sets in a tile.
SET_WEIGHT = 128
# Shingles are counted by shuffle address plus a 32-bit key. Collisions are rare and can only inflate a count.
SHINGLE_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4")])
TOTAL_COUNT_DTYPE = np.dtype("<u4")
SET_SCHEMA = (
    "digest binary, first_id long, size long, tokens array<long>, typicality long"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_tokens: int = 1 << 18,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text); other columns are ignored.

    Each text becomes a set of word n-grams of length ``shingle_words``, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. No links are missed,
    regardless of group size. Texts are never truncated, so a single task holds all shingles of a text.

    Null, empty or blank texts have no shingles and no links. Rows with a null id have no links and a null
    component. Rows with the same id share a component. Empty input returns an empty result.
    """
    ratio = _to_fraction(threshold)
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        members, sets = _build_shingle_sets(docs, ratio, shingle_words, scratch)
        grouped = _assign_groups(sets, ratio, tile_tokens, scratch)
        missed_links = _cogroup_candidate_tiles(
            grouped, ratio, tile_tokens, scratch, skip_own_group=True
        ).applyInArrow(
            lambda probes, indexed: _find_spanning_links(probes, indexed, ratio),
            "a long, b long",
        )
        first_ids = sets.selectExpr("set_id AS node", "first_id AS component")
        links = relabel(
            relabel(
                missed_links.union(grouped.select("set_id", "key")), "a", first_ids
            ),
            "b",
            first_ids,
        )
        duplicate_links = members.where("size > 0").select("doc_id", "first_id")
        components = find_connected_components(links.union(duplicate_links))
        result = members.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        return checkpoint(relabel(result, "component_id", components))


def find_similar_pairs(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_tokens: int = 1 << 18,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (a, b, similarity) and a row-to-text mapping (doc_id, first_id).

    Each text is identified by its smallest doc id. Edge cases are handled as in ``find_near_duplicate_groups``.
    A group of n near-duplicates produces O(n^2) pairs, so prefer that function if you only need the groups.
    """
    ratio = _to_fraction(threshold)
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        members, sets = _build_shingle_sets(docs, ratio, shingle_words, scratch)
        grouped = _assign_groups(sets, ratio, tile_tokens, scratch)
        pairs = _cogroup_candidate_tiles(
            grouped, ratio, tile_tokens, scratch, skip_own_group=False
        ).applyInArrow(
            lambda probes, indexed: _find_all_links(probes, indexed, ratio),
            "a long, b long, similarity double",
        )
        return checkpoint(pairs), checkpoint(members.select("doc_id", "first_id"))


def _to_fraction(threshold: float) -> Fraction:
    if not 0.001 <= threshold <= 1:
        raise ValueError(f"the threshold must lie between 0.001 and 1, not {threshold}")
    return Fraction(threshold).limit_denominator()


def _build_shingle_sets(
    docs: DataFrame, ratio: Fraction, shingle_words: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, first_id, size) for each row, and the shingle sets of distinct texts that could have a match."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(text).alias("digest"),
        text.alias("text"),
    )
    texts = keyed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("text").alias("text")
    )
    blocks = texts.mapInArrow(
        _pack_text_blocks,
        "bytes long, texts array<struct<digest binary, first_id long, text string>>",
    )
    blocks = scratch.store(
        blocks.withColumn("address", F.monotonically_increasing_id())
    )
    n_words, n_blocks = (
        blocks.agg(F.sum("bytes") / BYTES_PER_WORD, F.count("*")).fillna(0).first()
    )
    count_route = ShuffleRoute(address_count(n_words), n_words)
    reply_route = ShuffleRoute(n_blocks, n_words)

    partials = count_route.delivered(
        blocks.mapInArrow(
            lambda batches: _emit_partial_counts(batches, shingle_words, count_route),
            PARCEL_SCHEMA,
        )
    )
    totals = partials.groupBy("address").applyInArrow(
        lambda packed: _aggregate_shingle_counts(packed, reply_route), PARCEL_SCHEMA
    )
    totals = scratch.store(reply_route.delivered(totals))
    sets = cogroup_by_keys(blocks, totals, "address").applyInArrow(
        lambda block, counts: _build_ordered_sets(block, counts, shingle_words, ratio),
        SET_SCHEMA,
    )
    sets = scratch.store(sets.withColumn("set_id", F.monotonically_increasing_id()))
    scratch.discard(blocks, totals)
    members = (
        keyed.drop("text")
        .join(sets.select("digest", "first_id", "size"), "digest")
        .drop("digest")
    )
    return scratch.store(members), sets.where("typicality IS NOT NULL").drop("digest")


def _pack_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], BLOCK_BYTES):
            texts = batch[chunk].to_struct_array()
            yield pa.record_batch(
                {
                    "bytes": [texts.nbytes],
                    "texts": to_list_column(texts, np.array([0, len(texts)])),
                }
            )


def _block_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = zip(
        *(
            shingle_sets(texts[chunk], shingle_words)
            for chunk in text_chunk_slices(texts, CHUNK_BYTES)
        )
    )
    return np.concatenate(shingles), lengths_to_bounds(
        np.concatenate([np.diff(part) for part in offsets])
    )


def _emit_partial_counts(
    batches: Iterator[pa.RecordBatch], shingle_words: int, route: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate shingle counts within each block so that frequent shingles do not become hot keys."""
    for batch in batches:
        for block_id, texts in zip(batch["address"].to_pylist(), batch["texts"]):
            shingles = np.sort(
                _block_shingles(texts.values.field("text"), shingle_words)[0]
            )
            runs = run_bounds(shingles)
            shingles = shingles[runs[:-1]]
            receivers = (shingles >> 32) * route.receivers >> (SHINGLE_BITS - 32)
            yield from route.pack(
                make_records(SHINGLE_COUNT_DTYPE, shingles, np.diff(runs)),
                receivers,
                block_id,
            ).to_batches()


def _aggregate_shingle_counts(packed: pa.Table, route: ShuffleRoute) -> pa.Table:
    """Sum the partial counts per shingle and route the corpus totals back to the senders, preserving input order."""
    partials, senders = unpack_records(packed, SHINGLE_COUNT_DTYPE)
    sorted_keys = np.sort(
        partials["key"].astype(np.uint64) << 32
        | np.arange(len(partials), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    runs = run_bounds(sorted_keys >> 32)
    sums = np.add.reduceat(partials["count"][order], runs[:-1], dtype=np.int64)
    totals = np.empty(len(partials), TOTAL_COUNT_DTYPE)
    totals[order] = np.repeat(
        np.minimum(sums, np.iinfo(TOTAL_COUNT_DTYPE).max).astype(TOTAL_COUNT_DTYPE),
        np.diff(runs),
    )
    return route.pack(totals, senders, packed["address"][0].as_py())


def _build_ordered_sets(
    block: pa.Table, totals: pa.Table, shingle_words: int, ratio: Fraction
) -> pa.Table:
    """Build a sorted token set per text. Tokens are shared shingles with their log frequency in the high bits.

    ``typicality`` is the number of shared shingles with more than half the set's median frequency, minus the
    number of other shingles. Among near-duplicates, it is highest for the text they were derived from.
    """
    texts = single(block["texts"]).flatten()
    shingles, offsets = _block_shingles(texts.field("text"), shingle_words)
    counts = unpack_records(totals, TOTAL_COUNT_DTYPE)[0][
        np.unique(shingles, return_inverse=True)[1]
    ]
    shared_idx = np.flatnonzero(counts > 1)
    tokens = (3 * np.log2(counts[shared_idx])).astype(
        np.int64
    ) << SHINGLE_BITS | shingles[shared_idx]
    sizes = np.diff(offsets)
    token_offsets = np.searchsorted(shared_idx, offsets)
    is_candidate = (sizes > 0) & (
        np.diff(token_offsets) * ratio.denominator >= sizes * ratio.numerator
    )
    is_candidate &= texts.field("first_id").is_valid().to_numpy(zero_copy_only=False)

    token_lists = [None] * len(texts)
    typicality = [None] * len(texts)
    for i in np.flatnonzero(is_candidate):
        token_slice = slice(token_offsets[i], token_offsets[i + 1])
        token_lists[i], token_counts = np.sort(tokens[token_slice]), np.sort(
            counts[shared_idx[token_slice]]
        )
        typicality[i] = (
            2
            * np.count_nonzero(token_counts > token_counts[len(token_counts) // 2] // 2)
            - sizes[i]
        )
    columns = {
        "digest": texts.field("digest"),
        "first_id": texts.field("first_id"),
        "size": sizes,
    }
    columns |= {
        "tokens": pa.array(token_lists, pa.list_(pa.int64())),
        "typicality": pa.array(typicality, pa.int64()),
    }
    return pa.table(columns)


def _assign_groups(
    sets: DataFrame, ratio: Fraction, tile_tokens: int, scratch: ScratchDir
) -> DataFrame:
    """Add each set's connected group ``key`` and that group's ``home`` tile. Groups may still be merged later."""
    leaders = sets.drop("first_id")
    keys = sets.selectExpr(
        "set_id",
        "set_id AS key",
        f"size + {SET_WEIGHT} AS weight",
        "tokens[0] AS rarest",
    )
    for seed in count():
        assigned = scratch.store(_assign_leaders(leaders, seed, ratio, tile_tokens))
        merges = assigned.selectExpr("set_id AS node", "leader AS component").where(
            "node <> component"
        )
        leaders = assigned.where("set_id = leader").drop("leader")
        keys = relabel(keys, "key", merges)
        if (
            merges.groupBy("component")
            .count()
            .where(F.col("count") >= MERGE_THRESHOLD)
            .isEmpty()
        ):
            break
    keys = scratch.store(keys)
    set_tiles = keys.select("set_id", "key").join(
        scratch.store(_assign_home_tiles(keys, tile_tokens, scratch)), "key"
    )
    return scratch.store(sets.drop("typicality").join(set_tiles, "set_id"))


def _assign_home_tiles(
    keys: DataFrame, tile_tokens: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each group to a tile and return (key, home), where ``home`` is a (crowd, tile) struct.

    A large group gets a dedicated tile, with ``crowd`` set to its member count. Small groups are packed
    into shared tiles in order of their rarest token, which tends to co-locate candidates.
    """
    agg_exprs = "count(*) AS members", "sum(weight) AS weight", "min(rarest) AS rarest"
    groups = keys.groupBy("key").agg(*map(F.expr, agg_exprs))
    groups = scratch.store(
        groups.withColumn("is_small", F.col("weight") <= tile_tokens // 4)
    )
    small_groups = with_cumulative_offset(
        groups.where("is_small"), ["is_small"], ["rarest", "key"], F.col("weight")
    )
    shared_tile = f"-1 - start div {tile_tokens - tile_tokens // 4}"
    large_groups = groups.where("NOT is_small").selectExpr(
        "key", "struct(members AS crowd, key AS tile) AS home"
    )
    return large_groups.union(
        small_groups.selectExpr("key", f"struct(0L AS crowd, {shared_tile} AS tile)")
    )


def _assign_leaders(
    sets: DataFrame, seed: int, ratio: Fraction, tile_tokens: int
) -> DataFrame:
    """Bucket sets into tiles by MinHash, group similar sets within each tile, and add each group's ``leader``."""
    weight = F.col("size") + SET_WEIGHT
    keyed = sets.withColumn(
        "key",
        F.array_min(
            F.transform("tokens", lambda token: F.xxhash64(token, F.lit(seed)))
        ),
    )
    salt_counts = block_counts(keyed, weight, tile_tokens)
    most_typical = F.max_by(
        F.struct(*sets.columns), F.struct("typicality", "set_id")
    ).alias("hub")
    representatives = (
        keyed.join(salt_counts, "key")
        .groupBy("key")
        .agg(most_typical)
        .select("hub.*", "key")
    )
    salted = salt_rows(keyed, salt_counts, "block", "set_id").withColumn(
        "is_guest", F.lit(False)
    )
    replicas = replicate_across_salts(representatives, salt_counts, "block").withColumn(
        "is_guest", F.lit(True)
    )
    # Most MinHash buckets contain only a few sets, so many buckets share a tile.
    n_tiles = (sets.agg(F.sum(weight)).first()[0] or 0) // tile_tokens + 1
    return (
        salted.unionByName(replicas)
        .withColumn("tile", F.pmod(F.xxhash64("key", "block"), F.lit(n_tiles)))
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _select_tile_leaders(tile, ratio),
            "set_id long, size long, tokens array<long>, typicality long, leader long",
        )
    )


def _select_tile_leaders(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Self-join a tile and select each group's most typical set as its leader. Only leaders keep their tokens."""
    tile = tile.sort_by(
        [(name, "descending") for name in ("key", "typicality", "set_id")]
    )
    sets = TokenSets.of(tile)
    indices = np.arange(len(tile))
    groups = indices.copy()
    for probe, matches, _ in SkipIndex(sets).answers(sets, ratio):
        _merge_groups(groups, np.append(matches, probe))
    order = np.lexsort((-sets.ids, -tile["typicality"].to_numpy(), groups))
    leaders = order[np.searchsorted(groups[order], groups)]
    columns = {name: tile[name] for name in ("set_id", "size", "typicality")}
    columns |= {
        "tokens": tile["tokens"].take(pa.array(indices, mask=leaders != indices)),
        "leader": sets.ids[leaders],
    }
    return pa.table(columns).filter(~tile["is_guest"].to_numpy())


def _merge_groups(groups: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Merge the groups containing ``members`` in place, and return their original labels."""
    merge_mask = np.bincount(groups[members], minlength=len(groups)) > 0
    original_labels = np.flatnonzero(merge_mask)
    if len(original_labels) > 1:
        groups[merge_mask[groups]] = original_labels[0]
    return original_labels


def _cogroup_candidate_tiles(
    sets: DataFrame,
    ratio: Fraction,
    tile_tokens: int,
    scratch: ScratchDir,
    *,
    skip_own_group: bool,
) -> PandasCogroupedOps:
    """Cogroup probes and indexed sets so that every similar pair shares a tile.

    Probes are shuffled from the smaller group to the larger, to avoid replicating a large group for each outlier.
    With ``skip_own_group``, a set probes its own tile only if an earlier group there shares one of its tokens.
    A token's ``reach`` is the maximum size of a matching set, assuming this is the first token they share.
    A token is ``late`` if its reach is below its own set's size; the first shared token cannot be late in both.
    """
    numerator = ratio.numerator
    denominator = ratio.denominator
    prefixes = sets.selectExpr(
        "set_id",
        "key",
        "home",
        "size",
        "bigint(size(tokens)) AS listed",
        f"posexplode(slice(tokens, 1, int(size(tokens) - (size * {numerator} - 1) div {denominator}))) AS (position, token)",
    ).withColumn(
        "reach",
        F.expr(
            f"(listed - position) * {numerator + denominator} div {numerator} - size"
        ),
    )
    prefixes = prefixes.withColumn("late", F.col("reach") < F.col("size"))
    agg_exprs = (
        "min(size) smallest",
        "max(reach) target_reach",
        "every(late) late",
        "min(key) first_key",
    )
    inverted_index = scratch.store(
        prefixes.groupBy("token", F.col("home").alias("target"))
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "late", F.expr("explode(if(late, array(false), array(false, true)))")
        )
    )
    hits = prefixes.join(inverted_index, ["token", "late"]).where(
        "smallest <= reach AND size <= target_reach"
    )
    hits = hits.where(
        "home < target OR home = target AND first_key < key"
        if skip_own_group
        else "home <= target"
    )
    routes = scratch.store(
        hits.selectExpr(
            "set_id", "target.tile AS key", "home = target AS is_home"
        ).distinct()
    )
    target_tiles = broadcast_if_small(scratch.store(routes.select("key").distinct()))
    indexed = sets.withColumn("key", F.col("home.tile")).join(target_tiles, "key")
    return tiles(
        sets.drop("key").join(routes, "set_id"),
        indexed,
        F.col("size") + SET_WEIGHT,
        tile_tokens,
        "set_id",
    )


def _join_tile(
    probes: pa.Table, indexed: pa.Table, ratio: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run the similarity join for one tile, sorting probes by MinHash so that similar sets are adjacent."""
    if len(probes) and len(indexed):
        sets = TokenSets.of(probes)
        order = np.argsort(np.minimum.reduceat(mix64(sets.tokens), sets.bounds[:-1]))
        for probe, matches, overlaps in SkipIndex(TokenSets.of(indexed)).answers(
            TokenSets.of(probes.take(order)), ratio
        ):
            yield order[probe], matches, overlaps


def _find_spanning_links(
    probes: pa.Table, indexed: pa.Table, ratio: Fraction
) -> pa.Table:
    """Return a spanning forest of the tile's matches, as links between set ids."""
    groups, links = np.arange(len(indexed)), []
    for probe, matches, _ in _join_tile(probes, indexed, ratio):
        links += [(probe, group) for group in _merge_groups(groups, matches)]
    left_idx, right_idx = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "a": probes["set_id"].to_numpy()[left_idx],
            "b": indexed["set_id"].to_numpy()[right_idx],
        }
    )


def _find_all_links(probes: pa.Table, indexed: pa.Table, ratio: Fraction) -> pa.Table:
    """Return the tile's links by ``first_id``. Links within a group are found in both directions and deduplicated."""
    matches = [
        np.broadcast_arrays(*result) for result in _join_tile(probes, indexed, ratio)
    ]
    left_idx, right_idx, overlaps = np.hstack([np.zeros((3, 0), np.int64), *matches])
    sizes, set_ids, ids = (
        np.array(
            [probes[name].to_numpy()[left_idx], indexed[name].to_numpy()[right_idx]]
        )
        for name in ("size", "set_id", "first_id")
    )
    links = pa.table(
        {
            "a": ids.min(axis=0),
            "b": ids.max(axis=0),
            "similarity": overlaps / (sum(sizes) - overlaps),
        }
    )
    return links.filter(
        ~probes["is_home"].to_numpy()[left_idx] | (set_ids[0] > set_ids[1])
    )
