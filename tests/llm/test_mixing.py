"""Tests for source mixing: target allocation, sampling and block contents."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import rows
from wattshed.llm import mixing
from wattshed.llm.mixing import (
    BlockSchedule,
    mix_sources,
    permute_indices,
    allocate_source_targets,
)
from wattshed.llm.queries import mix_usage


def reference_source_targets(sizes, weights):
    capped = set()
    while True:
        uncapped = [source for source in range(len(sizes)) if source not in capped]
        remaining_budget = Fraction(3, 2) * sum(sizes) - sum(
            2 * sizes[source] for source in capped
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := {
                source for source in uncapped if targets[source] > 2 * sizes[source]
            }
        ):
            return [targets.get(source, 2 * size) for source, size in enumerate(sizes)]
        capped |= over_cap


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1))
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert allocate_source_targets(sizes, weights, 1.5, 2) == reference_source_targets(
        sizes, weights
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_permutation(count):
    permutations = [
        permute_indices(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        )
        for key in (1, 2)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 16 or (permutations[0] != permutations[1]).any()


def test_shards_have_multinomial_variance_and_exact_totals():
    sizes = np.array([400_003, 900_000, 0])
    targets = np.array([700_001, 300_000, 0])
    schedule = BlockSchedule(sizes, targets, block_words=10, shard_blocks=100, seed=0)
    slots = pa.Table.from_batches(
        schedule.slots([pa.record_batch({"id": range(schedule.draws)})])
    ).to_pandas()
    assert slots.groupby("source_no").n_words.sum().tolist() == [700_001, 300_000]
    assert (
        not slots.duplicated(["source_no", "epoch", "block"]).any()
        and not slots.duplicated(["shard", "slot"]).any()
    )
    assert slots[slots.source_no == 0].groupby("shard").size().var() == pytest.approx(
        100 * 0.7 * 0.3, rel=0.2
    )


def test_blocks_texts_and_usage_are_consistent(documents):
    # Each word encodes its document ID and position, so block contents can be traced back to the input.
    sources = ["hot", "hot", "hot", "rare", None, "unlisted"]
    docs = [
        (n, " \n".join(f"{n}:{i}" for i in range(n % 37 or 2000)), sources[n % 6])
        for n in range(1, 200)
    ]
    df = add_conflicting_columns(documents(docs), "doc", "start", "epoch", "words")
    weights = {"hot": 1, "rare": 5, None: 1}
    mix = mix_sources(df, weights, total_share=0.8, block_words=16, shard_blocks=8)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()

    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mix.texts().collect() for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    assert max(word_counts.values()) == 2 and sum(
        len(block.words) != 16 for block in blocks
    ) <= 2 * len(weights)
    for source in set(sources):
        source_usage = [row for row in usage if row.source == source]
        assert (
            sum(row.taken for row in source_usage)
            == int(source_usage[0].target)
            <= 2 * source_usage[0].source_size
        )
        assert (source_usage[0].target == 0) == (source == "unlisted")

    reordered_df = add_conflicting_columns(
        documents(docs[::-1], partitions=5), "doc", "start", "epoch", "words"
    )
    reordered_mix = mix_sources(
        reordered_df, weights, total_share=0.8, block_words=16, shard_blocks=8
    )
    assert rows(reordered_mix.usage()) == rows(mix.usage())


def test_counts_null_blank_and_duplicate_rows(documents):
    docs = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "", None),
        (4, " x y", "b"),
        (4, " x y", "b"),
        (None, "z", "b"),
    ]
    mix = mix_sources(documents(docs), [1], total_share=9)
    expected_usage = [
        (None, 1, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 2, 4),
        (4, 2, 4),
    ]
    assert rows(mix.usage().select("doc_id", "size", "taken")) == expected_usage
    assert rows(mix.texts().select("text")) == [(" x y",)] * 4 + [("z",)] * 2


def test_blocks_can_be_reconstructed_from_text_positions(documents):
    mix = mix_sources(
        documents([f"{n} " * n for n in range(30)]),
        [1],
        total_share=1.5,
        block_words=8,
        shard_blocks=5,
    )
    segments = []
    for row in mix.texts().collect():
        words = iter(row.text.split())
        segments += [
            (
                span.shard,
                span.slot,
                span.start,
                [next(words) for _ in range(span.length)],
            )
            for span in row.places
        ]
    expected_words = [
        word
        for block in mix.blocks().orderBy("shard", "slot").collect()
        for word in block.words
    ]
    assert [word for *_, words in sorted(segments) for word in words] == expected_words


def test_rejects_too_many_sources(documents, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(documents([(n, "x", str(n)) for n in range(3)]), [1])


def test_empty_input_returns_empty_mix(documents):
    mix = mix_sources(documents([]), [1])
    assert mix.usage().count() == mix.blocks().count() == mix.texts().count() == 0


def test_query_meets_all_source_targets(spark, sample_dir):
    usage = mix_usage(spark, sample_dir).toPandas()
    sources = usage.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    expected = reference_source_targets(
        sources["size"].tolist(), [5, 2, 1] * len(sources)
    )
    assert sources.target.tolist() == [float(target) for target in expected]
    assert sources.taken.tolist() == [int(target) for target in expected]
    assert (usage.taken <= 2 * usage["size"]).all()
