"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), computed on a single shard.

Trigrams (u, v, w) are stored as the columns of a three-row array of word ids of up to 63 bits. They are sorted by
(v, u, w), so trigrams with the same middle word or context are contiguous. The bigram (v, w) is stored as (0, v, w).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorloom.llm.arrays import find_run_starts

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BYTE_PLANES_TYPE = pa.list_(pa.list_(pa.binary()))


def ngram_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return integer keys that preserve n-gram order and equality. Keys from different calls are not comparable."""
    first, middle, last = ngrams
    return _pair_keys(_pair_keys(middle, first), last)


def trailing_bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the trailing bigram of each trigram."""
    return np.stack([np.zeros_like(trigrams[0]), *trigrams[1:]])


def encode_byte_planes(*columns: np.ndarray) -> list[list[bytes]]:
    """Split integer columns into byte planes and compress each plane. Small, frequent ids take about 1.5 bytes."""
    packed = []
    for column in columns:
        n_planes = (int(column.astype(np.uint64).max()).bit_length() + 7) // 8
        packed.append(
            [
                pa.compress((column >> 8 * i).astype(np.uint8), "zstd", asbytes=True)
                for i in range(n_planes)
            ]
        )
    return packed


def decode_byte_planes(
    rows: pa.Table | pa.RecordBatch, *column_indices: int
) -> np.ndarray:
    """Decode the selected columns from ``n`` and ``planes``, concatenated across rows.

    Returns int32 if all values fit in three bytes, otherwise int64.
    """
    sizes = rows["n"].to_pylist()
    packed_rows = [
        [row[column].as_py() for column in column_indices] for row in rows["planes"]
    ]
    width = (
        4 if all(len(planes) < 4 for packed in packed_rows for planes in packed) else 8
    )
    columns = np.zeros((len(column_indices), sum(sizes), width), np.uint8)
    start = 0
    for size, packed in zip(sizes, packed_rows):
        for column, planes in zip(columns, packed):
            for i, plane in enumerate(planes):
                column[start : start + size, i] = np.frombuffer(
                    pa.decompress(plane, size, "zstd"), np.uint8
                )
        start += size
    return columns.view(f"<i{width}")[:, :, 0]


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = np.asarray(counts_of_counts, float)
    k = np.arange(1, 4)
    if n.all():
        discounts = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def interpolate_from_totals(
    counts: np.ndarray,
    totals: np.ndarray,
    lower_probs: np.ndarray,
    discounts: np.ndarray,
) -> np.ndarray:
    """Compute the same probabilities as ``Counts.interpolate`` from n-gram counts and pre-aggregated context totals.

    Each row of ``totals`` holds the context's total count and its number of n-grams with counts of 1, 2 and 3+.
    """
    mass = (
        counts
        - discounts.take(counts, mode="clip")
        + totals[:, 1:] @ discounts[1:] * lower_probs
    )
    return np.divide(mass, totals[:, 0], out=lower_probs.copy(), where=totals[:, 0] > 0)


@dataclass(frozen=True)
class UnigramRule:
    """Maps a word's continuation count (its number of distinct preceding words) to its unigram probability."""

    discounts: np.ndarray
    total: int
    floor: float

    @classmethod
    def of(
        cls, counts: np.ndarray, n_words: np.ndarray, n_outcomes: int
    ) -> "UnigramRule":
        """Fit from the number of words with each count, spreading the discounted mass over ``n_outcomes`` words."""
        discounts = estimate_discounts(
            [n_words[counts == k].sum() for k in range(1, 5)]
        )
        total = int(counts @ n_words)
        backoff_mass = discounts.take(counts, mode="clip") @ n_words
        return (
            cls(discounts, total, backoff_mass / total / n_outcomes)
            if total
            else cls(discounts, 1, 1 / n_outcomes)
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities for the given continuation counts."""
        return (
            counts - self.discounts.take(counts, mode="clip")
        ) / self.total + self.floor


@dataclass(frozen=True)
class Counts:
    """Sorted, distinct n-grams of a single order, with their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray) -> "Counts":
        """Count the occurrences of each distinct n-gram."""
        _, first_indices, counts = np.unique(
            ngram_sort_keys(ngrams), return_index=True, return_counts=True
        )
        return cls(ngrams.take(first_indices, axis=1), counts)

    @classmethod
    def unpack(cls, rows: pa.Table | pa.RecordBatch) -> "Counts":
        """Decode packed rows and sum the counts by n-gram."""
        return cls._summed(
            decode_byte_planes(rows, 0, 1, 2), *decode_byte_planes(rows, 3)
        )

    @classmethod
    def total(cls, parts: Iterable["Counts"]) -> "Counts":
        """Merge partial counts, summing by n-gram."""
        return cls._summed(
            *map(np.hstack, zip(*((part.grams, part.counts) for part in parts)))
        )

    @classmethod
    def _summed(cls, ngrams: np.ndarray, counts: np.ndarray) -> "Counts":
        keys = ngram_sort_keys(ngrams)
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        return cls(
            ngrams.take(order[run_starts], axis=1),
            np.add.reduceat(counts[order], run_starts, dtype=np.int64),
        )

    @property
    def counts_of_counts(self) -> np.ndarray:
        """The number of n-grams with each count from 1 to 4."""
        return np.bincount(np.minimum(self.counts, 5), minlength=6)[1:5]

    def continuations(self) -> "Counts":
        """Return the continuation count (number of distinct preceding words) of each trailing bigram."""
        return Counts.of(trailing_bigrams(self.grams))

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram, or 0 if it is unseen."""
        n = len(self.counts)
        if not n:
            return np.zeros_like(ngrams[0])
        keys = ngram_sort_keys(np.hstack([self.grams, ngrams]))
        indices, is_known = _search_sorted(keys[:n], keys[n:])
        return is_known * self.counts[indices]

    def interpolate(
        self, ngrams: np.ndarray, lower_probs: np.ndarray, discounts: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context.

        Interpolates the discounted count with the lower-order ``lower_probs``, weighted by the backoff mass.
        """
        n = len(self.counts)
        if not n:
            return lower_probs
        keys = _pair_keys(
            np.append(self.grams[1], ngrams[1]), np.append(self.grams[0], ngrams[0])
        )
        ngram_discounts = discounts.take(self.counts, mode="clip")
        run_starts = find_run_starts(keys[:n])
        totals = np.add.reduceat(self.counts, run_starts)
        backoff_mass = np.add.reduceat(ngram_discounts, run_starts)
        context_idx, has_context = _search_sorted(keys[run_starts], keys[n:])
        keys = _pair_keys(keys, np.append(self.grams[2], ngrams[2]))
        ngram_idx, has_ngram = _search_sorted(keys[:n], keys[n:])
        probs = (
            has_ngram * (self.counts - ngram_discounts)[ngram_idx]
            + backoff_mass[context_idx] * lower_probs
        ) / totals[context_idx]
        return np.where(has_context, probs, lower_probs)


def _pair_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Combine id pairs into order-preserving int64 keys, using dense ranks if the ids would overflow."""
    if (int(major.max(initial=0)) + 1) * (int(minor.max(initial=0)) + 1) >= 2**63:
        major, minor = (
            np.unique(ids, return_inverse=True)[1] for ids in (major, minor)
        )
    return major.astype(np.int64) * (int(minor.max(initial=0)) + 1) + minor


def _search_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys
