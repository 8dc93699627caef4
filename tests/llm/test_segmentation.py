"""Tests for segmentation sampling, checked against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from wattshed.llm.arrays import flatten_bytes
from wattshed.llm.lattice import Lattice, Trie, Vocabulary, gumbel_top_k, log_inclusion
from wattshed.llm.queries import sampled_segmentations
from wattshed.llm.segmentation import decode, load_vocabulary, sample_segmentations
from wattshed.llm.tokenizer_pair import PIECE_FILE

SCORES = {
    b"a": -1.0,
    b"b": -1.5,
    b"ab": -2.0,
    b"ba": -3.0,
    b"aba": -3.5,
    b" ": -1.0,
    b" a": -2.5,
}
SMALL_VOCABULARY = Vocabulary(
    (*SCORES, *(bytes([value]) for value in range(256))),
    np.array([*SCORES.values(), *[-9.0] * 256]),
    len(SCORES) + np.arange(256),
    leading_space=False,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def segmentation_probabilities(text):
    def enumerate_paths(suffix):
        if not suffix:
            yield ()
        for piece_id, piece in enumerate(SCORES):
            yield from (
                ((piece_id, *path) for path in enumerate_paths(suffix[len(piece) :]))
                if suffix.startswith(piece)
                else ()
            )

    weights = {
        path: math.exp(SMALL_VOCABULARY.scores[list(path)].sum())
        for path in enumerate_paths(text.encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def draw(text, n_trials, k):
    lattice = Lattice(
        *flatten_bytes(pa.array([text] * n_trials)),
        SMALL_VOCABULARY,
        Trie(SMALL_VOCABULARY),
        alpha=1.0,
    )
    samples, thresholds = gumbel_top_k(lattice, np.arange(n_trials), k)
    paths = [
        [tuple(ids.tolist()) for ids in np.split(s.ids, s.bounds[1:-1])]
        for s in samples
        if len(s.texts)
    ]
    return paths, samples, thresholds


def test_large_k_returns_every_segmentation_once():
    expected = segmentation_probabilities("abab aba")
    paths, samples, thresholds = draw("abab aba", 1, len(expected) + 3)
    assert sorted(path for (path,) in paths) == sorted(expected)
    assert [math.exp(s.log_probs[0]) for s in samples[: len(paths)]] == pytest.approx(
        [expected[p] for (p,) in paths]
    )
    assert log_inclusion(samples[0].log_probs, thresholds) == 0


def test_distribution_matches_sampling_without_replacement():
    expected = segmentation_probabilities("abab aba")
    n_trials = 60_000
    paths, samples, thresholds = draw("abab aba", n_trials, 3)
    assert all(len(set(trial_paths)) == 3 for trial_paths in zip(*paths))
    pair_counts = Counter(zip(paths[0], paths[1]))
    pair_probs = {
        (a, b): expected[a] * expected[b] / (1 - expected[a])
        for a in expected
        for b in expected
        if a != b
    }
    chi_squared = sum(
        (pair_counts[pair] - n_trials * prob) ** 2 / (n_trials * prob)
        for pair, prob in pair_probs.items()
    )
    assert chi_squared < len(pair_probs) + 5 * math.sqrt(2 * len(pair_probs))

    # Weighting by inverse inclusion probability gives an unbiased estimate of any expectation; here, the token count.
    estimates = sum(
        np.exp(s.log_probs - log_inclusion(s.log_probs, thresholds)) * np.diff(s.bounds)
        for s in samples
    )
    assert estimates.mean() == pytest.approx(
        sum(len(path) * prob for path, prob in expected.items()), rel=0.01
    )


def test_edge_case_and_long_texts_round_trip(documents, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <0x41> </s>",
        generate_text(0, 30_000),
        generate_text(1, 40),
        "a" * 20_000,
    ]
    sampled_df = sample_segmentations(
        add_conflicting_columns(documents(texts), "seed", "ids"), vocabulary, samples=3
    )
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    )
    samples_by_doc = defaultdict(list)
    for row in decode(sampled_df, vocabulary).collect():
        assert (
            row.text == texts[row.doc_id] and row.round_trip and row.log_inclusion <= 0
        )
        assert row.ids is None or model.decode(row.ids) == row.text
        samples_by_doc[row.doc_id].append(row.ids and tuple(row.ids))
    assert samples_by_doc[0] == [None] and samples_by_doc[1] == [[]]
    assert all(len(set(samples_by_doc[doc_id])) == 3 for doc_id in range(5, len(texts)))


def test_samples_are_independent_of_other_rows_and_differ_by_key(documents, vocabulary):
    def collect_samples(docs, partitions):
        result = sample_segmentations(documents(docs, partitions), vocabulary).collect()
        return [
            (row.doc_id, row.sample, tuple(row.ids), row.log_prob, row.log_inclusion)
            for row in result
        ]

    text = generate_text(0, 200)
    single_doc_samples = collect_samples([(7, text)], 1)
    batch_samples = collect_samples(
        [(1, generate_text(1, 90)), (7, text), (8, text), (7, text), (None, text)], 2
    )
    assert sorted(row for row in batch_samples if row[0] == 7) == sorted(
        single_doc_samples * 2
    )
    assert len({row[2] for row in batch_samples}) == 8


def test_decode_tolerates_invalid_ids_and_bytes(spark, vocabulary):
    letter_id = vocabulary.pieces.index(b" a")
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    df = spark.createDataFrame(
        [([1, letter_id, None, -4, 10**6, 2],), ([invalid_byte_id],), (None,)],
        "ids array<int>",
    )
    assert [row.text for row in decode(df, vocabulary).collect()] == ["a", "�", None]


def test_handles_empty_input_and_null_or_empty_texts(documents, vocabulary):
    assert sample_segmentations(documents([]), vocabulary).count() == 0
    assert (
        decode(sample_segmentations(documents([]), vocabulary), vocabulary).collect()
        == []
    )
    assert sample_segmentations(documents([None, ""]), vocabulary).count() == 2


def test_query_returns_two_samples_per_document(spark, sample_dir, stated):
    counts = sampled_segmentations(spark, sample_dir).selectExpr(
        "count_if(round_trip)", "count(DISTINCT doc_id, ids)"
    )
    assert [tuple(counts.first())] == stated(
        "SELECT 2 * count(*), 2 * count(*) FROM documents"
    )
