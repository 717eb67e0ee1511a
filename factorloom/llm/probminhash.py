"""Weighted word shingles, ProbMinHash signatures, and exact probability Jaccard similarity.

Probability Jaccard (Moulton and Jiang, 2018) generalizes Jaccard similarity to weighted sets, and reduces to it
when all weights are equal. Two ProbMinHash signatures (Ertl, 2020) match in a given slot with that probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    MAX_SLICE_ROWS,
    Words,
    splitmix64,
    lengths_to_offsets,
    ranges,
    find_run_starts,
)

# Reserve the high bits of each shingle key for the text index, so a single sort orders the shingles of all texts.
_HASH_BITS = np.uint64(64 - (MAX_SLICE_ROWS - 1).bit_length())
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_ARRIVALS_PER_STEP = 64
_ELEMENTS_PER_PRODUCT = 2048

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """The sorted distinct shingle hashes and their occurrence counts for each text in a batch."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Lowercase and shingle a batch slice. A text with fewer than ``n_words`` words, even zero, yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        padded_offsets = lengths_to_offsets(words.counts + n_words)
        padded_hashes = np.zeros(padded_offsets[-1] + n_words, np.uint64)
        padded_hashes[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(n_words):
            window_hashes *= _WORD_HASH_MULTIPLIER
            window_hashes += padded_hashes[i : i + len(window_hashes)]

        shingle_counts = np.maximum(words.counts - n_words + 1, 1)
        key_prefixes = np.arange(len(shingle_counts), dtype=np.uint64) << _HASH_BITS
        hash_mask = (np.uint64(1) << _HASH_BITS) - np.uint64(1)
        keys = np.sort(
            splitmix64(window_hashes[ranges(padded_offsets[:-1], shingle_counts)])
            & hash_mask
            | np.repeat(key_prefixes, shingle_counts)
        )
        run_starts = find_run_starts(keys)
        offsets = np.searchsorted(run_starts, lengths_to_offsets(shingle_counts))
        return cls(
            (keys[run_starts] & hash_mask).view(np.int64),
            np.diff(run_starts, append=len(keys)),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[WeightedSet]:
        return (self[text] for text in range(len(self)))

    def __getitem__(self, text: int) -> WeightedSet:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[span], self.weights[span]


def compute_signatures(shingles: Shingles, n_slots: int, seed: int = 0) -> np.ndarray:
    """Return ProbMinHash signatures: per text and slot, a 64-bit hash identifying the shingle that arrived first.

    Each shingle drives a Poisson process, seeded by its hash and with rate equal to its weight, whose arrivals are
    assigned to random slots. A process stops once its time exceeds the largest per-slot minimum for its text, since
    it can no longer update any slot. In a long text, most shingles stop after one arrival.
    """
    min_times = np.full(len(shingles) * n_slots, np.inf)
    slot_hashes = np.zeros(len(min_times), np.uint64)
    text_indices = np.repeat(np.arange(len(shingles)), np.diff(shingles.offsets))
    hashes = shingles.hashes.view(np.uint64)
    weights = shingles.weights
    current_times = np.zeros(len(text_indices))

    n_drawn = 0
    while len(text_indices):
        n_arrivals = min(max(n_drawn // 2, 1), _MAX_ARRIVALS_PER_STEP)
        random_bits = splitmix64(
            splitmix64((seed << 32) + n_drawn + np.arange(n_arrivals))[:, None] + hashes
        )
        interarrival_times = -np.log(
            ((random_bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32
        )
        arrival_times = current_times + np.cumsum(interarrival_times, axis=0) / weights
        slots = text_indices * n_slots + (
            (random_bits.view(np.int64) & 0xFFFFFFFF) * n_slots >> 32
        )

        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(arrival_times == min_times[slots])
        slot_hashes[slots.take(min_indices)] = random_bits.take(min_indices)

        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, n_slots).max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        hashes = hashes[active]
        weights = weights[active]
        current_times = arrival_times[-1][active]
        n_drawn += n_arrivals
    return splitmix64(slot_hashes).reshape(-1, n_slots)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute probability Jaccard: the sum over shared i of 1 / (the sum over all j of max(x_j / x_i, y_j / y_i)).

    With shared elements sorted by descending x / y, the maximum is the x term up to i and the y term after it.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_indices = np.searchsorted(right_hashes, left_hashes)
    is_shared = right_hashes.take(right_indices, mode="clip") == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    x_prefix_sums = left_weights.sum() - x.sum() + x.cumsum()
    y_suffix_sums = right_weights.sum() - y.cumsum()
    return float(np.sum(1 / (x_prefix_sums / x + y_suffix_sums / y)))


def similarity_upper_bounds(
    left_sets: Sequence[WeightedSet], right_sets: Sequence[WeightedSet]
) -> np.ndarray:
    """Return an upper bound on the similarity of every (left, right) pair of sets, exact when weights are equal.

    The bound is 1 / (1/x + 1/y - 1), where x and y are the fractions of each set's weight in their intersection.
    These fractions are computed as matrix products over the elements present on both sides.
    """
    sides = [_Entries.of(sets) for sets in (left_sets, right_sets)]
    common_hashes = np.intersect1d(
        *(side.hashes[find_run_starts(side.hashes)] for side in sides),
        assume_unique=True
    )
    x, y = np.zeros((2, len(left_sets), len(right_sets)))
    for start in range(0, len(common_hashes), _ELEMENTS_PER_PRODUCT):
        left_matrix, right_matrix = (
            side.matrix(common_hashes[start : start + _ELEMENTS_PER_PRODUCT])
            for side in sides
        )
        x += left_matrix @ np.sign(right_matrix).T
        y += np.sign(left_matrix) @ right_matrix.T
    return np.divide(x * y, x + y - x * y, out=np.zeros_like(x), where=x > 0)


@dataclass(frozen=True)
class _Entries:
    """The elements of several weighted sets, sorted by hash, each with its set index and normalized weight."""

    n_sets: int
    hashes: np.ndarray
    owners: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[WeightedSet]) -> "_Entries":
        columns_per_set = (
            (hashes, np.full(len(hashes), i), weights / weights.sum())
            for i, (hashes, weights) in enumerate(sets)
        )
        columns = [np.concatenate(column) for column in zip(*columns_per_set)]
        order = np.argsort(columns[0])
        return cls(len(sets), *(column[order] for column in columns))

    def matrix(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return a dense matrix of normalized weights, with one row per set and one column per given hash."""
        span = slice(
            *np.searchsorted(self.hashes, [sorted_hashes[0], sorted_hashes[-1] + 1])
        )
        col_indices = np.searchsorted(sorted_hashes, self.hashes[span])
        is_match = sorted_hashes[col_indices] == self.hashes[span]
        weight_matrix = np.zeros((self.n_sets, len(sorted_hashes)))
        weight_matrix[self.owners[span][is_match], col_indices[is_match]] = self.shares[
            span
        ][is_match]
        return weight_matrix
