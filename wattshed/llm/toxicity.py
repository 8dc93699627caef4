"""Toxicity classifier based on a support vector machine (SVM) with a subsequence string kernel.

The SVM is trained on labelled sentences with multiple-instance learning. A sentence is as toxic as its
highest-scoring token, so all tokens of a clean sentence must be below the margin, while a toxic sentence needs
only one token (the witness) above it (Andrews et al., "Support vector machines for multiple-instance learning",
2003). A document's score is a logistic function of its top few margins. One insult is enough to flag a text of
any length, unless the labels show that such words also occur in isolation in clean texts.

The kernel tolerates inserted and repeated letters. A token is one run of letters or several joined together:
runs separated only by punctuation, consecutive single letters, or up to four adjacent runs whose concatenation
starts with a toxic prefix learned in training. This catches insults split by a space as well as insults made of
two harmless words. In this module, "word" means any such token. Scoring takes one pass and no shuffle.
"""

from __future__ import annotations

import unicodedata
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    lengths_to_bounds,
    byte_masks,
    distinct,
    sliding_uint64,
    owners,
    concat_ranges,
    reduce_rows,
    run_bounds,
    text_chunk_slices,
    true_runs,
)
from wattshed.llm.string_kernel import (
    BOUNDARY_SYMBOL,
    ALPHABET_SIZE,
    WORD_WIDTH,
    Nystrom,
    SubsequenceKernel,
)
from wattshed.llm.training import labelled_sample
from wattshed.llm.words import code_points, shingle_sets

# Separator types between two runs of letters, ordered from weakest to strongest.
PUNCTUATION, FULL_STOP, SPACE, SENTENCE_END, TEXT_END = range(
    ALPHABET_SIZE, ALPHABET_SIZE + 5
)
DIGIT_SYMBOL = 27
# Text is tokenized in small batches and scored in large ones, where each distinct word is scored only once.
TOKENIZE_BATCH_BYTES = 1 << 17
SCORE_BATCH_BYTES = 8 << 20
# Prior logistic coefficients: the intercept (log-odds for a clean text), then a weight for each of the top 3 margins.
PRIOR_ODDS = -6.0, 6.0, 0.0, 0.0
# A string counts as evidence only if it is at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 5
# The SVM bias is fixed at this value, so a word that is similar to no landmark lies on the clean margin.
CLEAN_MARGIN = -1.0
# Exponent applied to a witness's evidence, as a fraction of the significance threshold, in its sample weight.
EVIDENCE_DISCOUNT = 4
FIT_PASSES = 3
MISSPELLINGS = 2
SOLVER_STEPS = 500
# Maximum number of letters in a word prefix, which is packed into one integer.
PREFIX_LENGTH = 8
MAX_JOINED_RUNS = 4
NO_PREFIXES = np.zeros(0, np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: distinct spellings, a spelling index per occurrence, and sentence and text offsets.

    Each occurrence covers ``spans`` runs of letters, starting at the run most recently flagged in ``starts_run``.
    """

    spellings: np.ndarray
    occurrences: np.ndarray
    starts_run: np.ndarray
    spans: np.ndarray
    sentence_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: np.ndarray, openings: np.ndarray = NO_PREFIXES
    ) -> Words:
        """Tokenize and dictionary-encode ``texts``, which must contain at least one text."""
        parts = [
            _tokenize_words(texts[chunk], alphabet, openings)
            for chunk in text_chunk_slices(texts, TOKENIZE_BATCH_BYTES)
        ]
        spellings, *run_fields, sentence_lengths, text_lengths = (
            np.concatenate(part) for part in zip(*parts)
        )
        encoded = pa.Array.from_buffers(
            pa.binary(WORD_WIDTH),
            len(spellings),
            [None, pa.py_buffer(spellings.ravel())],
        )
        encoded = encoded.dictionary_encode()
        spellings = np.frombuffer(
            encoded.dictionary.buffers()[1],
            np.uint8,
            WORD_WIDTH * len(encoded.dictionary),
        )
        bounds = lengths_to_bounds(sentence_lengths), lengths_to_bounds(text_lengths)
        return cls(
            spellings.reshape(-1, WORD_WIDTH),
            encoded.indices.to_numpy(),
            *run_fields,
            *bounds,
        )

    def peaks(self, margins: np.ndarray) -> np.ndarray:
        """Return a feature row per text: a 1 for the intercept, then its top margins in excess of ``CLEAN_MARGIN``.

        ``margins`` holds one value per spelling. Where words overlap, only the highest-scoring one counts.
        """
        active = np.flatnonzero((margins > CLEAN_MARGIN)[self.occurrences])
        excess = margins[self.occurrences[active]] - CLEAN_MARGIN
        spans = self.spans[active].astype(np.int64)
        runs = concat_ranges(np.cumsum(self.starts_run)[active] - 1, spans)
        run_max = np.zeros(len(self.occurrences))
        np.maximum.at(run_max, runs, np.repeat(excess, spans))
        is_peak = excess == reduce_rows(
            np.maximum, run_max[runs], lengths_to_bounds(spans), 0
        )
        text_ids = np.searchsorted(self.text_bounds, active[is_peak], "right") - 1
        excess = excess[is_peak]
        excess = excess[np.lexsort((-excess, text_ids))]
        ranks = concat_ranges(1, np.diff(run_bounds(text_ids)))
        features = np.zeros((len(self.text_bounds) - 1, len(PRIOR_ODDS)))
        is_top = ranks < len(PRIOR_ODDS)
        features[:, 0], features[text_ids[is_top], ranks[is_top]] = 1, excess[is_top]
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM, stored as per-landmark coefficients and their expansion into per-subsequence weights."""

    alphabet: np.ndarray
    kernel: SubsequenceKernel
    openings: np.ndarray
    landmarks: np.ndarray
    coefficients: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    odds: np.ndarray

    def word_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the SVM margin of each spelling."""
        weight_table = np.zeros(self.codes.max(initial=0) + 2, np.float32)
        weight_table[self.codes] = self.weights

        def compute_margins(spellings: np.ndarray) -> np.ndarray:
            margins = np.full(len(spellings), CLEAN_MARGIN)
            for rows, codes, weights, norms in self.kernel.features(spellings):
                margins[rows] += (weight_table.take(codes, mode="clip") * weights).sum(
                    axis=1
                ) / norms
            return margins

        return compute_margins


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 3_000,
    max_bytes: int = 32 << 20,
    landmarks: int = 768,
    decay: float = 0.6,
    cost: float = 4.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic and 0 is clean.

    Texts may be single sentences or whole documents. All sentences of a clean text are labelled clean.
    A sentence of a toxic text is labelled toxic if it contains a word that distinguishes toxic texts.
    Training uses at most ``rows_per_class`` whole texts per class and ``max_bytes`` of text; see
    ``labelled_sample``. If either class yields no words, warn and return a model that predicts every text as clean.
    """
    defaults = (
        np.zeros((0, WORD_WIDTH), np.uint8),
        np.zeros(0),
        np.zeros(0, int),
        np.zeros(0),
        np.array(PRIOR_ODDS),
    )
    model = ToxicityModel(
        _build_symbol_table(), SubsequenceKernel(decay), NO_PREFIXES, *defaults
    )
    texts, is_toxic = _drop_near_duplicates(
        *labelled_sample(docs, labels, rows_per_class, max_bytes)
    )
    if is_toxic.all() or not is_toxic.any():
        warnings.warn(
            "the labels lack toxic or clean texts, so every text will be called clean",
            stacklevel=2,
        )
        return model
    words = Words.of(texts, model.alphabet)
    evidence, clean_counts = _score_evidence(words, is_toxic)
    if len(bigrams := words.spellings[_find_toxic_bigrams(words, is_toxic, evidence)]):
        words = Words.of(texts, model.alphabet, _extract_prefixes(bigrams))
        evidence, clean_counts = _score_evidence(words, is_toxic)
    model = replace(model, openings=_extract_prefixes(words.spellings[evidence >= 1]))
    sentences = _select_toxic_sentences(words, is_toxic, evidence)
    clean_ids = np.flatnonzero((clean_counts > 0) & (evidence < 1))
    if not len(sentences) or not len(clean_ids):
        warnings.warn(
            "nothing sets the toxic texts apart, so every text will be called clean",
            stacklevel=2,
        )
        return model

    rng = np.random.default_rng(seed)
    margins = evidence
    negatives = clean_ids[
        np.argsort(-clean_counts[clean_ids], kind="stable")[: 2 * landmarks]
    ]
    for _ in range(FIT_PASSES):
        witnesses, counts = np.unique(
            _highest_margin_words(words, sentences, margins), return_counts=True
        )
        # Upweight witnesses that occur in many sentences, and downweight those with weak evidence.
        weights = (
            np.sqrt(counts)
            * np.minimum(evidence[witnesses] / min(evidence.max(), 1), 1)
            ** EVIDENCE_DISCOUNT
        )
        top_indices = np.argsort(-weights, kind="stable")[: 4 * landmarks]
        positives, weights = (
            words.spellings[witnesses[top_indices]],
            weights[top_indices],
        )
        landmark_words = np.vstack(
            [positives[: landmarks // 2], words.spellings[negatives]]
        )[:landmarks]
        nystrom = Nystrom(model.kernel, landmark_words)
        misspelt = [_insert_random_letter(positives, rng) for _ in range(MISSPELLINGS)]
        examples = np.vstack([positives, *misspelt, words.spellings[negatives]])
        misspelt_weights = np.tile(weights, MISSPELLINGS) / (4 * MISSPELLINGS)
        signed_weights = np.concatenate(
            [weights, misspelt_weights, -np.sqrt(clean_counts[negatives])]
        )
        coefficients = nystrom.coefficients(
            _fit_svm(nystrom.coordinates(examples), cost * signed_weights)
        )
        codes, code_weights = nystrom.expand(coefficients)
        model = replace(
            model,
            landmarks=landmark_words,
            coefficients=coefficients,
            codes=codes,
            weights=code_weights,
        )

        # Hard negative mining: the next pass adds the highest-scoring clean words and picks landmarks from them.
        margins = model.word_scorer()(words.spellings)
        negatives = distinct(
            np.append(
                negatives,
                clean_ids[
                    np.argsort(-margins[clean_ids], kind="stable")[: 2 * landmarks]
                ],
            )
        )
        negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    return replace(model, odds=_fit_logistic_regression(words.peaks(margins), is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that ``text`` as a whole is toxic.

    Each row is scored from its text alone, so duplicate rows and null ids need no special handling. A text
    that is null, empty or has no alphanumeric characters gets the same score as one with only clean words.
    Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_margins = model.word_scorer()
        for texts in batches:
            scores = np.empty(len(texts))
            for chunk in text_chunk_slices(texts, SCORE_BATCH_BYTES):
                words = Words.of(texts[chunk], model.alphabet, model.openings)
                scores[chunk] = _sigmoid(
                    (words.peaks(compute_margins(words.spellings)) * model.odds).sum(
                        axis=1
                    )
                )
            yield pa.array(scores)

    return docs.withColumn("score", toxicity("text"))


def _build_symbol_table() -> np.ndarray:
    """Map each 16-bit code point to a symbol. Letters outside a-z are hashed into the remaining symbols."""

    def to_symbol(character: str) -> int:
        normalized = unicodedata.normalize("NFKC", character).lower()[0]
        if "a" <= normalized <= "z":
            return ord(normalized) - ord("a") + 1
        if normalized.isalnum():
            return (
                DIGIT_SYMBOL
                + 1
                + ord(normalized) % (BOUNDARY_SYMBOL - DIGIT_SYMBOL - 1)
                if normalized.isalpha()
                else DIGIT_SYMBOL
            )
        if character.isspace():
            return SENTENCE_END if character == "\n" else SPACE
        return FULL_STOP if normalized in ".!?" else PUNCTUATION

    return np.array([to_symbol(chr(code)) for code in range(1 << 16)], np.uint8)


def _tokenize_words(
    texts: pa.Array, alphabet: np.ndarray, openings: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's spelling, the letter runs it covers, and the word counts per sentence and per text."""
    codes, text_bounds = code_points(texts)
    symbols = alphabet.take(codes, mode="clip")
    symbols[1:][(symbols[:-1] == FULL_STOP) & (symbols[1:] == SPACE)] = SENTENCE_END
    symbols[text_bounds[1:] - 1] = TEXT_END
    starts, lengths = true_runs(symbols < ALPHABET_SIZE)
    separators = np.maximum.reduceat(symbols, starts)
    run_offsets = lengths_to_bounds(lengths)
    letters = sliding_uint64(symbols[symbols < ALPHABET_SIZE], WORD_WIDTH)

    # Emit a word for each run of letters, for runs separated only by punctuation, for three or more single letters
    # in a row, and for runs that start with a known prefix. Each span is (first run, number of separators crossed).
    spelled_starts, spelled_gaps = true_runs(
        (lengths[:-1] == 1) & (lengths[1:] == 1) & (separators[:-1] < TEXT_END)
    )
    spans = [(np.arange(len(starts)), 0), true_runs(separators < SPACE)]
    spans += [
        (spelled_starts[spelled_gaps > 1], spelled_gaps[spelled_gaps > 1]),
        *_find_prefixed_spans(letters, run_offsets, separators, openings),
    ]
    first_runs, gap_counts = np.hstack([np.broadcast_arrays(*span) for span in spans])
    order = np.argsort(first_runs, kind="stable")
    first_runs, ends = (
        first_runs[order],
        run_offsets[(first_runs + gap_counts + 1)[order]],
    )

    # Split words longer than the kernel width into sliding windows with 50% overlap.
    window_counts = np.maximum(
        (ends - run_offsets[first_runs] - 1) // (WORD_WIDTH // 2), 1
    )
    first_runs = np.repeat(first_runs, window_counts)
    window_starts = run_offsets[first_runs] + concat_ranges(0, window_counts) * (
        WORD_WIDTH // 2
    )
    remaining = np.repeat(ends, window_counts) - window_starts
    run_fields = np.diff(first_runs, prepend=-1) > 0, np.repeat(
        gap_counts[order] + 1, window_counts
    ).astype(np.int32)
    spellings = np.column_stack(
        [
            letters[window_starts + offset] & byte_masks(remaining - offset)
            for offset in range(0, WORD_WIDTH, 8)
        ]
    )
    sentence_ids = lengths_to_bounds(separators >= SENTENCE_END)[first_runs]
    return (
        spellings,
        *run_fields,
        np.diff(run_bounds(sentence_ids)),
        np.diff(np.searchsorted(starts[first_runs], text_bounds)),
    )


def _find_prefixed_spans(
    letters: np.ndarray,
    run_offsets: np.ndarray,
    separators: np.ndarray,
    openings: np.ndarray,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield spans of two or more space-separated letter runs whose prefix is in ``openings``."""
    run_prefixes = letters[run_offsets[:-1]]
    first_runs = np.flatnonzero(
        np.isin(run_prefixes & byte_masks(3), openings & byte_masks(3), kind="table")
    )
    for gap_count in range(1, MAX_JOINED_RUNS):
        first_runs = first_runs[separators[first_runs + gap_count - 1] == SPACE]
        prefixes = run_prefixes[first_runs] & byte_masks(
            np.minimum(
                run_offsets[first_runs + gap_count + 1] - run_offsets[first_runs],
                PREFIX_LENGTH,
            )
        )
        yield first_runs[_find_in_sorted(openings, prefixes) >= 0], gap_count


def _extract_prefixes(spellings: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct prefixes of the spellings. Pairs of spellings are concatenated first."""
    words = (bytes(spelling).replace(b"\0", b"") for spelling in spellings)
    return distinct(
        np.array(
            [int.from_bytes(word[:PREFIX_LENGTH], "little") for word in words],
            np.uint64,
        )
    )


def _find_toxic_bigrams(
    words: Words, is_toxic: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return the spelling index pairs of significant bigrams from toxic texts with no significant single word."""
    vocab_size = max(len(words.spellings), 1)
    lengths = np.diff(words.text_bounds)
    is_unexplained = is_toxic & (
        reduce_rows(
            np.maximum, (evidence >= 1)[words.occurrences], words.text_bounds, 0
        )
        == 0
    )
    bigrams = (
        words.occurrences[:-1].astype(np.int64) * vocab_size + words.occurrences[1:]
    )
    candidates, counts = np.unique(
        bigrams[np.repeat(is_unexplained, lengths)[:-1]], return_counts=True
    )
    candidates = candidates[counts > 2]
    candidate_ids, num_candidates = _find_in_sorted(candidates, bigrams), max(
        len(candidates), 1
    )
    matches = np.flatnonzero(candidate_ids >= 0)
    text_ids = np.searchsorted(words.text_bounds, matches, "right") - 1
    text_ids, candidate_ids = np.divmod(
        distinct(text_ids * num_candidates + candidate_ids[matches]), num_candidates
    )
    toxic_counts, clean_counts = (
        np.bincount(
            candidate_ids[is_toxic[text_ids] == label], minlength=len(candidates)
        )
        for label in (True, False)
    )
    is_significant = (
        _scaled_log_likelihood_ratio(
            toxic_counts,
            clean_counts,
            (lengths[is_toxic].sum() + 1) / (lengths.sum() + 2),
        )
        >= 1
    )
    return np.column_stack(np.divmod(candidates[is_significant], vocab_size))


def _find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_array, values)
    return np.where(
        np.searchsorted(sorted_array, values, "right") > indices, indices, -1
    )


def _drop_near_duplicates(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Deduplicate by MinHash and label, so the words of a heavily duplicated text are not mistaken for evidence."""
    seen = {}
    for chunk in text_chunk_slices(texts, TOKENIZE_BATCH_BYTES):
        shingles, bounds = shingle_sets(texts[chunk], 5)
        for row in np.flatnonzero(np.diff(bounds)):
            seen.setdefault(
                (shingles[bounds[row]], is_toxic[chunk.start + row]), chunk.start + row
            )
    unique_rows = np.array(list(seen.values()), np.int64)
    return texts.take(unique_rows), is_toxic[unique_rows]


def _score_evidence(
    words: Words, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each spelling's evidence of toxicity (its own or its best 4-gram's) and its clean document frequency.

    Evidence is a log-likelihood ratio, scaled so that it is rare for any string to reach 1 by chance.
    """
    vocab_size = len(words.spellings)
    text_ids, spelling_ids = np.divmod(
        distinct(owners(words.text_bounds) * vocab_size + words.occurrences),
        max(vocab_size, 1),
    )
    toxic_counts, clean_counts = (
        np.bincount(spelling_ids[is_toxic[text_ids] == label], minlength=vocab_size)
        for label in (True, False)
    )
    compute_llr = partial(
        _scaled_log_likelihood_ratio,
        share=(toxic_counts.sum() + 1) / (len(text_ids) + 2),
    )
    ngrams = np.ascontiguousarray(sliding_window_view(words.spellings, 4, axis=1)).view(
        "<u4"
    )[..., 0]
    rows, offsets = np.nonzero(words.spellings[:, 3:])
    ngram_ids = np.unique(
        2 * ngrams[rows, offsets].astype(np.int64) + (offsets == 0), return_inverse=True
    )[1]
    evidence = compute_llr(toxic_counts, clean_counts)
    ngram_evidence = compute_llr(
        np.bincount(ngram_ids, toxic_counts[rows]),
        np.bincount(ngram_ids, clean_counts[rows]),
    )[ngram_ids]
    np.maximum.at(evidence, rows, np.where(evidence[rows] > 0, ngram_evidence, 0))
    return evidence, clean_counts


def _scaled_log_likelihood_ratio(
    hits: np.ndarray, misses: np.ndarray, share: float
) -> np.ndarray:
    """Score strings found in ``hits`` toxic and ``misses`` clean texts; ``share`` is the expected toxic fraction."""
    total = np.maximum(hits + misses, 1)
    llr = sum(
        n * np.log(np.maximum(n, 1) / (total * p))
        for n, p in ((hits, share), (misses, 1 - share))
    )
    meets_min_lift = hits * (1 - share) >= MIN_LIFT * misses * share
    return np.where(meets_min_lift, llr, 0) / np.log(
        4 * np.count_nonzero(total > 2) + 4
    )


def _select_toxic_sentences(
    words: Words, is_toxic: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return indices of toxic texts' sentences whose evidence is significant, or positive and highest in the text."""
    word_evidence = evidence[words.occurrences]
    sentence_max = reduce_rows(np.maximum, word_evidence, words.sentence_bounds, 0)
    text_max = reduce_rows(np.maximum, word_evidence, words.text_bounds, 0)
    text_ids = (
        np.searchsorted(words.text_bounds, words.sentence_bounds[:-1], "right") - 1
    )
    return np.flatnonzero(
        is_toxic[text_ids]
        & (sentence_max > 0)
        & (sentence_max >= np.minimum(text_max[text_ids], 1))
    )


def _highest_margin_words(
    words: Words, sentences: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the index of the highest-margin spelling in each of the given sentences."""
    starts = words.sentence_bounds[sentences]
    bounds = lengths_to_bounds(words.sentence_bounds[sentences + 1] - starts)
    spelling_ids = words.occurrences[concat_ranges(starts, np.diff(bounds))]
    return spelling_ids[
        np.lexsort((-margins[spelling_ids], owners(bounds)))[bounds[:-1]]
    ]


def _insert_random_letter(
    spellings: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Insert a random letter into each spelling, as data augmentation so that the SVM tolerates misspellings."""
    positions = rng.integers(1, np.maximum(np.count_nonzero(spellings, axis=1), 2))[
        :, None
    ]
    columns = np.arange(WORD_WIDTH)
    shifted = np.take_along_axis(spellings, columns - (columns > positions), axis=1)
    return np.where(
        columns == positions,
        rng.integers(1, DIGIT_SYMBOL, positions.shape, np.uint8),
        shifted,
    )


def _fit_svm(points: np.ndarray, signed_costs: np.ndarray) -> np.ndarray:
    """Return the weights that minimize squared hinge loss, using Newton's method in the primal (Chapelle, 2007)."""
    signs = np.sign(signed_costs)
    costs = np.abs(signed_costs)

    def compute_slacks(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - signs * (points @ weights.astype(np.float32) + CLEAN_MARGIN), 0
        )

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ np.square(compute_slacks(weights))

    weights, is_support = np.zeros(points.shape[1]), np.ones(len(points), bool)
    for step in range(SOLVER_STEPS):
        scaled_points = points[is_support] * np.sqrt(
            costs[is_support, None], dtype=np.float32
        )
        hessian = scaled_points.T @ scaled_points + np.eye(points.shape[1]) / 2
        newton_weights = np.linalg.solve(
            hessian,
            (costs * (signs - CLEAN_MARGIN) * is_support).astype(np.float32) @ points,
        )
        # Full Newton steps can cycle, so run a line search over successively halved step sizes.
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(12)
            ),
            key=compute_loss,
        )
        if step and compute_loss(next_weights) > (1 - 1e-6) * compute_loss(weights):
            return next_weights
        weights, is_support = next_weights, compute_slacks(next_weights) > 0
    raise RuntimeError(
        f"the support vector machine did not settle in {SOLVER_STEPS} steps"
    )


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit coefficients that map top margins to log-odds, regularized towards ``PRIOR_ODDS`` (after Platt, 1999)."""
    coefficients = np.array(PRIOR_ODDS)
    # Using an upper bound on the Hessian guarantees that steps never overshoot.
    inverse_hessian = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(coefficients))
    )
    for _ in range(2_000):
        coefficients -= inverse_hessian @ (
            features.T @ (_sigmoid(features @ coefficients) - is_toxic)
            + coefficients
            - PRIOR_ODDS
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
