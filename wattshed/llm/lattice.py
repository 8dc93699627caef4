"""Segmentation lattice for a batch of texts, with Gumbel top-k sampling of its paths.

Adding independent Gumbel noise to every path's log-probability and keeping the top k samples k
paths without replacement (Kool et al., "Stochastic beams and where to find them", 2019). There are
too many paths to enumerate, so an A* search samples the noise top-down (Maddison et al.,
"A* sampling", 2014). Each item on the agenda (the priority queue) is a path prefix whose priority is
the perturbed log-probability of its best completion. This priority is exact because the lattice gives
the total probability of all continuations. The best prefix is extended to a full path, and each
alternative branch is added to the agenda with its noise truncated below that priority. Every step is
vectorized across the texts in the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattshed.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    mix64,
    owners,
    concat_ranges,
    reduce_rows,
    run_bounds,
    uniform,
)

# Upper bound on the Gumbel noise that a ``uniform`` draw can produce.
MAX_NOISE = 37.0
# A prefix matches sample ``parent`` up to byte offset ``fork``, then takes ``edge`` to byte offset ``resume``.
PREFIX_DTYPE = np.dtype(
    [
        ("priority", "f8"),
        ("log_prob", "f8"),
        *((name, "i8") for name in ("text", "parent", "fork", "edge", "resume")),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """Bytes and log-probability per token id, the 256 byte-fallback ids, and whether texts get a leading space.

    Control tokens have no bytes.
    """

    pieces: tuple[bytes, ...]
    scores: np.ndarray
    byte_ids: np.ndarray
    leading_space: bool


class Trie:
    """Trie of vocabulary pieces, stored as a transition table. State 0 is the dead state and state 1 is the root."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        fallback_ids = set(vocabulary.byte_ids.tolist())
        piece_to_id = {
            piece: i
            for i, piece in enumerate(vocabulary.pieces)
            if piece and i not in fallback_ids
        }
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(1, len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes], 1)}
        self.moves = np.zeros(256 * (len(states) + 1), np.min_scalar_type(len(states)))
        self.moves[[256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes]] = (
            np.arange(len(prefixes)) + 2
        )
        self.ids = np.array(
            [-1, *(piece_to_id.get(prefix, -1) for prefix in states)], np.int32
        )
        # Byte pairs that can occur within one piece or character. Any other pair is a token boundary on every path.
        self.joined = np.tile(np.arange(256) >> 6 == 0b10, 256)
        self.joined[
            [256 * prefix[-2] + prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True


class Lattice:
    """All segmentations of a batch of texts, with each piece's probability conditioned on the preceding path.

    Texts are split into words at boundaries that no piece crosses. Identical words share nodes and edges.
    """

    def __init__(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        vocabulary: Vocabulary,
        trie: Trie,
        alpha: float,
    ) -> None:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~trie.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        self.bounds = bounds
        self.word_bounds = np.flatnonzero(is_boundary)
        self.word_texts = owners(np.searchsorted(self.word_bounds, bounds))
        words = to_binary_column(data, self.word_bounds).dictionary_encode()
        word_bytes, starts = flatten_bytes(words.dictionary)

        # One node per byte of each distinct word, ordered by the number of bytes remaining in the word.
        remaining = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(word_bytes))
        offsets = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        self.nodes = np.empty(len(offsets), np.int64)
        self.nodes[offsets] = np.arange(len(offsets))
        self.word_shifts = starts[words.indices.to_numpy()] - self.word_bounds[:-1]
        remaining = remaining[offsets]

        self.sources, self.lengths, self.ids = _build_edges(
            word_bytes, offsets, remaining, vocabulary, trie
        )
        self.first_edges = run_bounds(self.sources)
        ends_word = self.lengths == remaining[self.sources]
        self.targets = np.where(
            ends_word,
            -1,
            self.nodes.take(offsets[self.sources] + self.lengths, mode="clip"),
        )
        self.log_probs = self._conditioned(
            alpha * vocabulary.scores[self.ids], run_bounds(remaining)
        )
        self.probs = np.exp(self.log_probs)
        self.probs[self.first_edges[1:] - 1] = np.inf

    def _conditioned(self, scores: np.ndarray, level_bounds: np.ndarray) -> np.ndarray:
        """Normalize edge scores to conditional log-probabilities with a backward log-sum-exp pass over each word."""
        log_beta = np.zeros(len(self.first_edges))
        for low, high in zip(level_bounds.tolist(), level_bounds[1:].tolist()):
            edge_bounds = self.first_edges[low : high + 1]
            edges = slice(edge_bounds[0], edge_bounds[-1])
            source = self.sources[edge_bounds[0] : edge_bounds[-1]] - low
            totals = scores[edges] + log_beta[self.targets[edges]]
            max_totals = np.full(high - low, -np.inf)
            np.maximum.at(max_totals, source, totals)
            log_beta[low:high] = max_totals + np.log(
                np.bincount(source, np.exp(totals - max_totals[source]))
            )
            scores[edges] = totals - log_beta[self.sources[edges]]
        return scores

    def follow(self, path: np.ndarray, resume: np.ndarray, keys: np.ndarray) -> None:
        """Sample each text's edges from byte offset ``resume`` on, writing them to ``path`` at their start offsets."""
        position = np.maximum(self.word_bounds[:-1], resume[self.word_texts])
        words = np.flatnonzero(position < self.word_bounds[1:])
        position = position[words]
        key = (keys - self.bounds[:-1].view(np.uint64))[self.word_texts[words]]
        node = self.nodes[position + self.word_shifts[words]]
        while len(node):
            edge = self.first_edges[node]
            residual = uniform(key + position.view(np.uint64)) - self.probs[edge]
            pending = np.flatnonzero(residual > 0)
            while len(pending):
                edge[pending] = next_edge = edge[pending] + 1
                residual[pending] = next_residual = (
                    residual[pending] - self.probs[next_edge]
                )
                pending = pending[np.flatnonzero(next_residual > 0)]
            path[position] = edge
            node = self.targets[edge]
            active = np.flatnonzero(node >= 0)
            node = node[active]
            key = key[active]
            position = (position + self.lengths[edge])[active]


@dataclass(frozen=True)
class Sample:
    """The n-th sampled segmentation of each text that has at least n: text indices, token ids and log-probabilities."""

    texts: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    log_probs: np.ndarray


def gumbel_top_k(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> tuple[list[Sample], np.ndarray]:
    """Sample up to ``k`` distinct paths per text and return them with the priority of the best unsampled path.

    Noise is a hash of the text's seed and an offset within the text, so results do not depend on batching.
    """
    starts, keys = lattice.bounds[:-1], mix64(seeds)
    agenda = np.zeros(len(seeds), PREFIX_DTYPE)
    agenda["text"], agenda["priority"], agenda["resume"] = (
        np.arange(len(seeds)),
        _gumbel_noise(~keys),
        starts,
    )
    paths = np.full((k, lattice.bounds[-1]), -1, np.int32)
    samples = []
    for sample_idx, path in enumerate(paths):
        best_idx = run_bounds(agenda["text"])[:-1]
        best = agenda[best_idx]
        agenda = np.delete(agenda, best_idx)
        text_idx = best["text"].copy()
        resume = lattice.bounds[1:].copy()
        if sample_idx:
            prefix_positions = concat_ranges(
                starts[text_idx], best["fork"] - starts[text_idx]
            )
            path[prefix_positions] = paths[
                np.repeat(best["parent"], best["fork"] - starts[text_idx]),
                prefix_positions,
            ]
            path[best["fork"]] = best["edge"]
        resume[text_idx] = best["resume"]
        lattice.follow(path, resume, mix64(keys + np.uint64(2 * sample_idx)))

        positions = np.flatnonzero(path >= 0)
        edges = path[positions].astype(np.int64)
        bounds = np.append(np.searchsorted(positions, starts[text_idx]), len(positions))
        log_probs = reduce_rows(np.add, lattice.log_probs[edges], bounds, 0)
        samples.append(Sample(text_idx, lattice.ids[edges], bounds, log_probs))
        best["parent"] = sample_idx
        noise_keys = mix64(keys + np.uint64(2 * sample_idx + 1)) - starts.view(
            np.uint64
        )
        agenda = _expand_agenda(
            agenda, best, lattice, positions, edges, noise_keys, room=k - sample_idx
        )
    return samples, _nth_priorities(agenda, len(seeds), 1)


def log_inclusion(log_probs: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the log-probability that a perturbed path score exceeds the threshold: log(1 - exp(-p / exp(threshold)))."""
    margin = log_probs - thresholds
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )


def _build_edges(
    word_bytes: np.ndarray,
    offsets: np.ndarray,
    remaining: np.ndarray,
    vocabulary: Vocabulary,
    trie: Trie,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching piece's source node, length and id, sorted by node. Unknown characters use byte fallback."""
    first_bytes = word_bytes[offsets]
    character_lengths = np.searchsorted(
        [0, 0xC0, 0xE0, 0xF0], np.arange(256), "right"
    ).astype(np.uint8)[first_bytes]
    char_in_vocab = np.zeros(len(offsets), bool)
    edges = []
    nodes = np.arange(len(offsets))
    states = np.ones(len(offsets), np.int64)
    length = 1
    while len(nodes):
        states = trie.moves[
            256 * states + word_bytes[offsets[nodes] + (length - 1)]
        ].astype(np.int64)
        ids = trie.ids[states]
        matched = np.flatnonzero(ids >= 0)
        sources = nodes[matched]
        edges.append((sources, np.full(len(sources), length, np.int16), ids[matched]))
        char_in_vocab[sources] |= character_lengths[sources] == length
        active = np.flatnonzero(
            (states > 0) & (nodes >= np.searchsorted(remaining, length, "right"))
        )
        nodes = nodes[active]
        states = states[active]
        length = length + 1
    sources = np.flatnonzero(~char_in_vocab)
    edges.append(
        (
            sources,
            np.ones(len(sources), np.int16),
            vocabulary.byte_ids[first_bytes[sources]].astype(np.int32),
        )
    )
    sources, lengths, ids = (np.concatenate(part) for part in zip(*edges))
    order = np.argsort(sources, kind="stable")
    return sources[order], lengths[order], ids[order]


def _expand_agenda(
    agenda: np.ndarray,
    parents: np.ndarray,
    lattice: Lattice,
    positions: np.ndarray,
    edges: np.ndarray,
    keys: np.ndarray,
    room: int,
) -> np.ndarray:
    """Add branches off the newly sampled paths to the agenda, keeping the top ``room`` prefixes per text.

    Prefix probability only decreases along a path, so the scan stops once even the maximum noise could not
    raise a prefix above the cutoff.
    """
    steps = np.searchsorted(positions, parents["resume"])
    ends = np.searchsorted(positions, lattice.bounds[parents["text"] + 1])
    prefix_scores = parents["log_prob"].copy()
    stride = 8
    while True:
        cutoffs = _nth_priorities(agenda, len(keys), room)[parents["text"]]
        if not len(
            active := np.flatnonzero(
                (steps < ends) & (prefix_scores + MAX_NOISE > cutoffs)
            )
        ):
            return agenda
        window = steps[active, None] + np.arange(stride)
        on_path = window < ends[active, None]
        scores = lattice.log_probs[edges.take(window, mode="clip")] * on_path
        cum_scores = prefix_scores[active, None] + np.cumsum(scores, axis=1)
        step, parent_idx, base_score = (
            window[on_path],
            active[np.nonzero(on_path)[0]],
            (cum_scores - scores)[on_path],
        )
        steps[active] += stride
        prefix_scores[active], stride = cum_scores[:, -1], min(2 * stride, 64)

        node = lattice.sources[edges[step]]
        degree = lattice.first_edges[node + 1] - lattice.first_edges[node]
        edge = concat_ranges(lattice.first_edges[node], degree)
        step, parent_idx, base_score = (
            np.repeat(values, degree) for values in (step, parent_idx, base_score)
        )
        log_prob = base_score + lattice.log_probs[edge]
        fork = positions[step]
        key = mix64(
            keys[parents["text"][parent_idx]] + fork.view(np.uint64)
        ) + lattice.ids[edge].astype(np.uint64)
        perturbed = log_prob + _gumbel_noise(key)
        accepted = np.flatnonzero(
            (edge != edges[step]) & (perturbed > cutoffs[parent_idx])
        )

        branches = parents[parent_idx[accepted]]
        branches["priority"] = -np.logaddexp(
            -branches["priority"], -perturbed[accepted]
        )
        branches["log_prob"], branches["fork"], branches["edge"] = (
            log_prob[accepted],
            fork[accepted],
            edge[accepted],
        )
        branches["resume"] = fork[accepted] + lattice.lengths[edge[accepted]]
        agenda = np.concatenate([agenda, branches])
        order = np.lexsort((-agenda["priority"], agenda["text"]))
        agenda = agenda[
            order[concat_ranges(0, np.diff(run_bounds(agenda["text"][order]))) < room]
        ]


def _nth_priorities(agenda: np.ndarray, n_texts: int, n: int) -> np.ndarray:
    """Return the priority of each text's n-th best prefix, or -inf if it has fewer than n."""
    nth = agenda[concat_ranges(1, np.diff(run_bounds(agenda["text"]))) == n]
    priorities = np.full(n_texts, -np.inf)
    priorities[nth["text"]] = nth["priority"]
    return priorities


def _gumbel_noise(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(keys)))
