"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows
from tests.support.graphs import groups_of
from wattshed.llm import jaccard, parcels
from wattshed.llm.arrays import lengths_to_bounds
from wattshed.llm.frames import tiles
from wattshed.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from wattshed.llm.queries import shingle_groups
from wattshed.llm.skip_index import TokenSets, SkipIndex
from wattshed.llm.statements import SHINGLE_GROUPS_SQL


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(docs, threshold, width):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in docs if doc_id is not None
    ]
    similarities = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and y
    )
    return [
        (min(a, b), max(a, b), float(value))
        for a, b, value in similarities
        if value >= Fraction(str(threshold))
    ]


def brute_force_groups(docs, threshold, width):
    groups = groups_of(pair[:2] for pair in brute_force_pairs(docs, threshold, width))
    component_ids = {member: min(group) for group in groups for member in group}
    return [
        (doc_id, len(shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in docs
    ]


def corpus():
    """Generate a cluster near the similarity threshold, a long edit chain, high-overlap texts and unrelated texts."""
    texts = [edited(generate_text("crowd", 150), n, n % 8) for n in range(120)] + [
        generate_text("chain", 100)
    ]
    for n in range(40):
        texts.append(edited(texts[-1], n, 2))
    texts += [
        f"{generate_text('shared', 70)} {generate_text(n, 4 + n)}" for n in range(20)
    ] + [generate_text(n, 50) for n in range(100, 120)]
    return list(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))


def test_groups_match_brute_force_including_edge_cases(documents):
    docs = corpus()
    long_text = generate_text("long", 40_000)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  Two",
        "one\ttwo\n",
        "one two three",
        "É",
        "é",
        long_text,
        edited(long_text, 0, 300),
    ]
    docs += [
        *enumerate(edge_cases, 1000),
        docs[0],
        docs[0],
        (None, docs[1][1]),
        (None, generate_text("alone", 9)),
    ]
    docs += [(2000, docs[-40][1]), (2000, docs[-41][1])]
    result = find_near_duplicate_groups(
        add_conflicting_columns(documents(docs), "digest", "component_id"),
        tile_tokens=4_000,
    )
    assert_same_rows(rows(result), brute_force_groups(docs, 0.8, 5))


def test_finds_pairs_missed_by_minhash(documents):
    # With a low threshold and roughly one tile per set, most pairs are only found by the global index.
    rng = random.Random(3)
    docs = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 8))))
        for n in range(70)
    ]
    result = find_near_duplicate_groups(
        documents(docs), threshold=0.5, shingle_words=1, tile_tokens=120
    )
    assert_same_rows(rows(result), brute_force_groups(docs, 0.5, 1))


def test_near_duplicates_connected_only_via_original_are_grouped_before_global_search(
    documents, monkeypatch
):
    original = generate_text("star", 150).split(" ")
    probe_counts = []
    edit_positions = [random.Random(n).sample(range(5, 145, 5), 3) for n in range(600)]
    near_duplicates = [
        [
            f"own{n}" if i in edit_positions[n] else word
            for i, word in enumerate(original)
        ]
        for n in range(600)
    ]
    monkeypatch.setattr(
        jaccard,
        "tiles",
        lambda probes, *args: probe_counts.append(probes.count())
        or tiles(probes, *args),
    )
    result = find_near_duplicate_groups(
        documents([" ".join(words) for words in (*near_duplicates, original)]),
        tile_tokens=8_000,
    )
    assert {row.component_id for row in result.collect()} == {0} and probe_counts[
        0
    ] < 50


def test_boilerplate_shingle_sets_are_shuffled_once_per_tile(documents, monkeypatch):
    paragraphs = [generate_text(f"stock {n}", 40) for n in range(60)]
    probe_counts = []
    paragraph_indices = [
        random.Random(n % 950).sample(range(60), 6)[:: 1 if n < 950 else -1]
        for n in range(1000)
    ]
    docs = [
        (n, " ".join(paragraphs[i] for i in indices))
        for n, indices in enumerate(paragraph_indices)
    ]
    monkeypatch.setattr(
        jaccard,
        "tiles",
        lambda probes, *args: probe_counts.append(probes.count())
        or tiles(probes, *args),
    )
    assert_same_rows(
        rows(find_near_duplicate_groups(documents(docs))),
        brute_force_groups(docs, 0.8, 5),
    )
    assert 0 < probe_counts[0] < 1.5 * len(docs)


def test_multi_stage_shuffle_of_counts_produces_same_groups(documents, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "RECORDS_PER_ADDRESS", 1000)
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 8000)
    assert_same_rows(
        rows(find_near_duplicate_groups(documents(corpus()))),
        brute_force_groups(corpus(), 0.8, 5),
    )


def test_pairs_exclude_nulls_blank_texts_and_exact_duplicates(documents):
    docs = [
        *enumerate([None, "", " ", "a b", "a b", "A  B"]),
        (3, "a b"),
        (None, "a B"),
    ]
    pairs_df, members_df = find_similar_pairs(
        add_conflicting_columns(documents(docs), "a", "home")
    )
    assert rows(pairs_df) == [(3, 5, 1.0)]
    assert rows(members_df) == [
        (None, None),
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    assert [df.count() for df in find_similar_pairs(documents([]))] == [0, 0]


def test_finds_all_similar_pairs_of_distinct_texts(documents):
    docs = corpus()
    min_id_by_text = {text: doc_id for doc_id, text in sorted(docs, reverse=True)}
    pairs_df, members_df = find_similar_pairs(documents(docs), tile_tokens=8_000)
    assert_same_rows(
        rows(pairs_df),
        brute_force_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()], 0.8, 5
        ),
    )
    assert_same_rows(
        rows(members_df), [(doc_id, min_id_by_text[text]) for doc_id, text in docs]
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
def test_skip_index_derives_exact_results_with_fewer_probes(monkeypatch, threshold):
    rng = random.Random(1)
    base_sets = [set(rng.sample(range(120), rng.randint(20, 60))) for _ in range(8)]
    sets = [
        sorted(base ^ set(rng.sample(range(120), rng.randint(0, 3))))
        for base in base_sets
        for _ in range(20)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    token_sets = TokenSets(
        np.arange(len(sets)), sizes, np.concatenate(sets), lengths_to_bounds(sizes)
    )
    index = SkipIndex(token_sets)
    probe_calls = []
    original_probe = SkipIndex.probe
    monkeypatch.setattr(
        SkipIndex, "probe", lambda *args: probe_calls.append(1) or original_probe(*args)
    )
    for set_id, similar_ids, overlaps in index.answers(token_sets, threshold):
        query_set = set(sets[set_id])
        overlap_counts = {
            n: len(query_set.intersection(other)) for n, other in enumerate(sets)
        }
        expected = {
            n: count
            for n, count in overlap_counts.items()
            if count >= threshold * len(query_set.union(sets[n]))
        }
        assert dict(zip(similar_ids, overlaps)) == expected
    assert len(probe_calls) < len(sets) / 2


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0


def test_shingle_groups_query_matches_reference_sql(spark, sample_dir, stated):
    assert_same_rows(
        rows(shingle_groups(spark, sample_dir)), stated(SHINGLE_GROUPS_SQL)
    )
