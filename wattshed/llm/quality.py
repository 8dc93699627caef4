"""A fastText-style quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams within words are hashed into the buckets of an embedding
table. A document is the mean of its feature embeddings, and a softmax layer maps that mean to
class probabilities (Joulin et al., "Bag of tricks for efficient text classification", 2017).
Both layers are trained with SGD on a bounded sample. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    GOLDEN_GAMMA,
    HASH_MULTIPLIERS,
    reduce_rows,
    text_chunk_slices,
)
from wattshed.llm.training import labelled_sample
from wattshed.llm.words import code_points, is_space, word_grams, word_hashes

CHUNK_BYTES = 1 << 16
# Character n-grams use far more memory than the source text, so long texts are hashed in chunks of this size.
STRETCH_CHARS = 1 << 18
REPEAT_MARKER = 1
# Small samples are trained for extra epochs to reach about this many SGD steps.
MIN_STEPS = 2_000


@dataclass(frozen=True)
class SubwordFeatures:
    """Feature hashing settings: the n-gram sizes to extract and the number of hash buckets."""

    word_grams: int = 2
    min_chars: int = 3
    max_chars: int = 5
    bucket_bits: int = 19

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all features in batches, as the bucket of each occurrence and each text's bounds in the batch."""
        shift = 64 - self.bucket_bits
        words, word_bounds = word_hashes(texts, lower_case=False)
        # Replace consecutive repeats of a word with a marker, so that all texts with such repeats share features.
        is_repeat = np.append(words == np.roll(words, 1), False)
        is_repeat[word_bounds] = False
        words[is_repeat[:-1]] = REPEAT_MARKER
        for width in range(1, self.word_grams + 1):
            ngrams, bounds = word_grams(words, word_bounds, width)
            yield (ngrams >> shift).view(np.int64), bounds

        codes, bounds = code_points(texts)
        for offset in range(0, len(codes), STRETCH_CHARS):
            for starts, ngrams in self._character_grams(
                codes[offset : offset + STRETCH_CHARS + self.max_chars]
            ):
                yield (ngrams * HASH_MULTIPLIERS[0] >> shift).view(
                    np.int64
                ), np.searchsorted(starts, bounds - offset)

    def _character_grams(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per width, the offsets and hashes of n-grams starting in the first ``STRETCH_CHARS`` code points.

        An n-gram may start or end with the whitespace around its word, but has no interior whitespace.
        """
        count = min(len(codes), STRETCH_CHARS)
        space_mask = np.append(is_space(codes), np.ones(self.max_chars, bool))
        padded = np.where(
            space_mask, np.uint64(0x20), np.resize(codes, len(space_mask))
        )
        ngrams = np.zeros(count, np.uint64)
        within_word = ~(space_mask[:-1] & space_mask[1:])[:count]
        for width in range(1, self.max_chars + 1):
            ngrams *= GOLDEN_GAMMA
            ngrams += padded[width - 1 :][:count]
            if width > 2:
                within_word &= ~space_mask[width - 2 :][:count]
            if width >= self.min_chars:
                starts = np.flatnonzero(within_word)
                yield starts, ngrams[starts]

    def shares(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        for chunk in text_chunk_slices(texts, CHUNK_BYTES):
            for parts in zip(
                *(
                    np.split(buckets, bounds[1:-1])
                    for buckets, bounds in self.of(texts[chunk])
                )
            ):
                buckets, counts = np.unique(
                    np.concatenate(parts).astype(np.int32), return_counts=True
                )
                yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: one embedding per hash bucket, plus the weights and bias of the softmax layer."""

    subwords: SubwordFeatures
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 2_000,
    max_bytes: int = 32 << 20,
    subwords: SubwordFeatures = SubwordFeatures(),
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is high quality and 0 is low.

    Training uses at most ``rows_per_class`` untruncated texts per class and ``max_bytes`` of text; see
    ``labelled_sample``. With no training examples, the model scores every text 0.5.
    """
    texts, targets = labelled_sample(docs, labels, rows_per_class, max_bytes)
    examples = list(subwords.shares(texts))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << subwords.bucket_bits, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    effective_epochs = max(epochs, MIN_STEPS // max(len(examples), 1))
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(effective_epochs)]
    )
    for step, example_index in enumerate(order):
        buckets, frequencies = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ output_weights + bias)
        error[int(targets[example_index])] -= 1
        error *= learning_rate * (1 - step / len(order))
        if len(buckets):
            # Divide by the frequencies' squared norm so the update to the mean is independent of text length.
            embeddings[buckets] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), output_weights @ error
            )
        output_weights -= np.outer(mean, error)
        bias -= error
    return QualityModel(subwords, embeddings, output_weights, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is high quality.

    Each row is scored on its text alone, so duplicate rows and null ids need no special handling. Null,
    empty or blank text has no features and is scored by the bias. Empty input gives empty output.
    """
    # Averaging commutes with the output layer, so tasks need only two logits per bucket.
    subwords = model.subwords
    logits = model.embeddings @ model.output
    bias = model.bias

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros((len(texts), 2))
            counts = np.zeros((len(texts), 1))
            for chunk in text_chunk_slices(texts, CHUNK_BYTES):
                for buckets, bounds in subwords.of(texts[chunk]):
                    sums[chunk] += reduce_rows(
                        np.add, logits.take(buckets, axis=0), bounds, 0
                    )
                    counts[chunk, 0] += np.diff(bounds)
            yield pa.array(_softmax(sums / np.maximum(counts, 1) + bias)[:, 1])

    return docs.withColumn("score", predict_probability("text"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
