"""Test the quality and toxicity classifiers on held-out and obfuscated texts.

The insults and low-quality texts below are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    words,
)
from wattshed.llm import quality, toxicity
from wattshed.llm.quality import SubwordFeatures, fit_quality, score_quality
from wattshed.llm.queries import (
    is_held_out,
    quality_scores,
    read_table,
    toxicity_scores,
    training_labels,
)
from wattshed.llm.string_kernel import (
    BOUNDARY_SYMBOL,
    ORDERS,
    WORD_WIDTH,
    Nystrom,
    SubsequenceKernel,
)
from wattshed.llm.toxicity import fit_toxicity, score_toxicity
from wattshed.llm.training import labelled_sample

INSULTS = ["nitwit", "dimbulb", "blockhead"]


@pytest.fixture
def labels(spark):
    return lambda pairs: spark.createDataFrame(list(pairs), "doc_id long, label int")


def scores(scored_df):
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def subsequence_weights(word, decay):
    """Return the L2-normalised subsequence weights of a word padded with boundary symbols."""
    word, weights = [BOUNDARY_SYMBOL, *word, BOUNDARY_SYMBOL], Counter()
    for indices in (
        indices for order in ORDERS for indices in combinations(range(len(word)), order)
    ):
        weights[tuple(word[i] for i in indices)] += decay ** (
            indices[-1] - indices[0] + 1 - len(indices)
        )
    norm = math.hypot(*weights.values())
    return Counter({key: weight / norm for key, weight in weights.items()})


def test_labelled_sample_is_bounded_untruncated_and_independent_of_partitioning(
    documents, labels
):
    docs = [
        *((n, generate_text(n, 20)) for n in range(200)),
        (200, None),
        (None, "no id"),
        (3, generate_text(3, 20)),
    ]
    labels_df = labels(
        [
            *((n, int(n % 10 == 0)) for n in range(201)),
            (1, None),
            (2, 7),
            (None, 1),
            (999, 1),
        ]
    )
    texts, is_positive = labelled_sample(documents(docs), labels_df, 50, 10**6)
    assert Counter(is_positive) == {False: 50, True: 20} and set(texts.to_pylist()) <= {
        text for _, text in docs[:200]
    }
    assert (
        labelled_sample(documents(docs[::-1], partitions=5), labels_df, 50, 10**6)[0]
        == texts
    )
    assert (
        500
        < sum(
            len(text.as_buffer())
            for text in labelled_sample(documents(docs), labels_df, 50, 1000)[0]
        )
        <= 1000
    )


def test_subword_features_include_words_bigrams_and_character_ngrams():
    counts = [
        np.diff(bounds).tolist()
        for _, bounds in SubwordFeatures().of(pa.array(["añb \n c", None, "wxyz"]))
    ]
    assert counts == [[2, 0, 1], [1, 0, 1], [4, 0, 4], [2, 0, 3], [1, 0, 2]]


def test_quality_score_is_softmax_of_mean_embedding(documents, labels):
    texts = [
        generate_text(n, 40) if n % 3 else "!! ".join(words(n, 40)).upper()
        for n in range(120)
    ]
    model = fit_quality(
        documents(texts), labels((n, int(n % 3 > 0)) for n in range(60))
    )
    texts += [*EDGE_CASE_TEXTS, generate_text("long", 50_000), texts[0]]
    actual = scores(
        score_quality(add_conflicting_columns(documents(texts), "score"), model)
    )
    assert [score >= 0.7 for score in actual[60:120]] == [
        n % 3 > 0 for n in range(60, 120)
    ]
    mean_embeddings = np.array(
        [
            weights @ model.embeddings[indices]
            for indices, weights in model.subwords.shares(pa.array(texts))
        ]
    )
    logits = mean_embeddings @ model.output + model.bias
    assert actual == pytest.approx(
        1 / (1 + np.exp(logits[:, 0] - logits[:, 1])), abs=1e-4
    )
    assert actual[-1] == actual[0]


def test_kernel_counts_gapped_subsequences_and_nystrom_reproduces_it():
    rng = random.Random(0)
    encoded_words = [
        rng.choices([1, 2, 3, 55], k=length) for length in range(1, WORD_WIDTH + 1)
    ]
    padded = np.array(
        [word + [0] * (WORD_WIDTH - len(word)) for word in encoded_words], np.uint8
    )
    features = [subsequence_weights(word, 0.5) for word in encoded_words]
    gram = np.array(
        [
            [sum(weight * b[key] for key, weight in a.items()) for b in features]
            for a in features
        ]
    )
    nystrom = Nystrom(SubsequenceKernel(0.5), padded)
    assert nystrom.likeness(padded) == pytest.approx(gram, abs=1e-4)
    assert nystrom.coordinates(padded) @ nystrom.coordinates(padded).T == pytest.approx(
        gram, abs=1e-3
    )


def test_detects_obfuscated_insults_at_any_position(documents, labels):
    sentences = [
        f"{generate_text(n, 5)} {INSULTS[n % 3] if n % 4 == 0 else 'friend'} {generate_text(-n, 4)}."
        for n in range(400)
    ]
    model = fit_toxicity(
        documents(sentences),
        labels((n, int(n % 4 == 0)) for n in range(400)),
        landmarks=128,
    )
    obfuscated = ["NITWIT!", "n i t w i t", "d.i.m.b.u.l.b", "block-head", "so,nitwit"]
    obfuscated += ["nittwit", "dimxbulb", "bl0ckhead"]
    toxic = [
        f"{generate_text(1000 + n, 30)} {insult} {generate_text(2000 + n, 30)}"
        for n, insult in enumerate(obfuscated)
    ]
    toxic += [f"{generate_text('long', 50_000)} dimbulb"]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000),
        *(generate_text(3000 + n, 60) for n in range(40)),
    ]
    actual = scores(
        score_toxicity(
            add_conflicting_columns(documents(toxic + clean), "score"), model
        )
    )
    assert [score >= 0.3 for score in actual] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert max(actual[len(toxic) :][:3]) < 0.01


def test_learns_toxic_bigrams_of_harmless_words(documents, labels):
    phrases = [
        "wet blanket",
        "wet towel",
        "warm blanket",
        "sad sack",
        "sad song",
        "flour sack",
    ]
    sentences = [
        f"{generate_text(n, 5)} {phrases[n % 6]} {generate_text(-n, 4)}."
        for n in range(900)
    ]
    model = fit_toxicity(
        documents(sentences),
        labels((n, int(n % 3 == 0)) for n in range(600)),
        landmarks=128,
    )
    actual = scores(score_toxicity(documents(sentences[600:]), model))
    assert [score >= 0.3 for score in actual] == [n % 3 == 0 for n in range(300)]


def test_detects_insults_split_by_a_space_in_held_out_documents(
    spark, sample_dir, documents
):
    sf_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, sf_dir, "toxic"))
    labelled_df = docs.join(read_table(spark, sf_dir, "labels"), "doc_id")
    doc_frequencies = [Counter(), Counter()]
    for text, toxic in labelled_df.select(F.lower("text"), "toxic").collect():
        doc_frequencies[toxic].update(set(re.findall(r"\w+", text)))

    def split_toxic_word(match):
        word, middle = match[0], len(match[0]) // 2
        return (
            f"{word[:middle]} {word[middle:]}"
            if doc_frequencies[1][word] >= max(doc_frequencies[0][word], 3)
            else word
        )

    held_out = labelled_df.filter(is_held_out() & (F.col("toxic") == 1)).collect()
    actual = scores(
        score_toxicity(
            documents(
                [re.sub(r"\w+", split_toxic_word, row.text.lower()) for row in held_out]
            ),
            model,
        )
    )
    assert np.mean(np.array(actual) >= 0.3) >= 0.9


def test_toxicity_query_matches_reference_kernel_sum(
    spark, documents, labels, tmp_path
):
    texts = [
        f"{generate_text(n, 5)} {INSULTS[n % 3] * (n % 4 == 0)} {INSULTS[0] * (n % 12 == 0)}"
        for n in range(200)
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = labels((n, int(n % 4 == 0)) for n in range(200)).toDF("doc_id", "toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    model = fit_toxicity(
        documents(texts), training_labels(spark, str(tmp_path), "toxic")
    )
    landmarks = [
        subsequence_weights([symbol for symbol in row if symbol], 0.6)
        for row in model.landmarks.tolist()
    ]

    def score_word(word):
        weights = subsequence_weights(
            [model.alphabet[ord(letter)].item() for letter in word], 0.6
        )
        kernels = [
            sum(
                weights[key] * landmark[key] for key in weights.keys() & landmark.keys()
            )
            for landmark in landmarks
        ]
        return max(math.sumprod(kernels, model.coefficients), 0)

    top_score_features = [
        [1, *sorted(map(score_word, text.split()), reverse=True)[:3]]
        for text in texts[:25]
    ]
    expected = 1 / (1 + np.exp(-np.array(top_score_features) @ model.odds))
    assert scores(toxicity_scores(spark, str(tmp_path)))[:25] == pytest.approx(
        expected, abs=1e-3
    )


def test_fit_warns_on_indistinguishable_classes_and_raises_on_non_convergence(
    documents, labels, monkeypatch
):
    with pytest.warns(UserWarning, match="nothing sets the toxic texts apart"):
        fit_toxicity(documents(["one two", "two one"]), labels([(0, 0), (1, 1)]))
    monkeypatch.setattr(toxicity, "SOLVER_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_toxicity(documents(["friend", "nitwit"]), labels([(0, 0), (1, 1)]))


@pytest.mark.filterwarnings("ignore:.*every text will be called clean")
@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
@pytest.mark.parametrize(
    "marks", [[], [(3, 1), (5, 1)], [(1, 0), (2, 1), (3, 0), (4, 1)], [(5, 0), (6, 1)]]
)
def test_returns_valid_scores_with_few_or_no_labels(
    documents, labels, fit, score, marks
):
    docs = documents([*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")])
    model = fit(docs, labels(marks))
    actual = scores(score(docs, model))
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= value <= 1 for value in actual
    )
    assert (
        score(
            documents([]), fit(documents([]), labels(marks)) if not marks else model
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("query", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_queries_have_high_recall_on_held_out_documents(
    spark, sample_dir, query, label
):
    sf_dir = sample_dir.replace("sf0.01", "sf0.1")
    held_out_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    recalls = (
        held_out_df.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_dir, tmp_path, query
):
    flipped_labels = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    read_table(spark, sample_dir, "labels").withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert scores(query(spark, str(tmp_path))) == pytest.approx(
        scores(query(spark, sample_dir)), abs=1e-6
    )


@pytest.mark.parametrize("stretch", [1, 7, 100])
def test_chunked_hashing_produces_same_features(monkeypatch, stretch):
    def extract_features():
        texts = pa.array([*EDGE_CASE_TEXTS, generate_text(0, 60)])
        return [
            (indices.tolist(), weights.tolist())
            for indices, weights in SubwordFeatures().shares(texts)
        ]

    expected = extract_features()
    monkeypatch.setattr(quality, "STRETCH_CHARS", stretch)
    assert extract_features() == expected
