"""Word tokenization and hashed subword features: the whole word, its prefixes and its byte n-grams."""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    LOW_BYTE_MASKS,
    WHITESPACE,
    Words,
    to_binary_array,
    sliding_uint64,
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    ranges,
    slice_batches,
)

SEPARATORS = WHITESPACE + string.punctuation.encode()
NGRAM_BYTES = 4

# Process distinct words and (word, feature) pairs in batches to keep temporary arrays small.
_WORDS_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Spelling:
    """Dictionary-encoded ``words`` of a batch of texts, with (word ID, feature ID) pairs in ``owners``/``features``.

    Text i is ``words[offsets[i]:offsets[i + 1]]``. Texts are lowercased and split on whitespace and punctuation.
    Each word has one whole-word feature and two per byte: the prefix ending there and the n-gram starting there.
    """

    words: np.ndarray
    offsets: np.ndarray
    n_distinct: int
    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, known_hashes: np.ndarray) -> "Spelling":
        """Encode non-null texts. Only features in ``known_hashes`` are kept, each identified by its index there."""
        (words, offsets), pairs = _dictionary_encode_words(texts), [
            np.zeros((2, 0), np.int32)
        ]
        for word_ids, hashes in _iter_feature_hashes(words.dictionary):
            feature_ids = (
                pc.index_in(hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()
            )
            pairs.append(
                np.stack([word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]])
            )
        return cls(
            words.indices.to_numpy(), offsets, len(words.dictionary), *np.hstack(pairs)
        )

    def with_only(self, selected_features: np.ndarray, n_features: int) -> "Spelling":
        """Return a copy with only ``selected_features``, reindexed from zero."""
        id_map = np.full(n_features, -1, np.int32)
        id_map[selected_features] = np.arange(len(selected_features))
        features = id_map[self.features]
        return replace(
            self, owners=self.owners[features >= 0], features=features[features >= 0]
        )

    def narrowed(self, windows: np.ndarray) -> tuple["Spelling", np.ndarray]:
        """Return the words in ``windows`` encoded as a single text, and the windows remapped to the new word IDs."""
        id_map = np.full(self.n_distinct + 1, -1)
        distinct_ids = np.unique(windows[windows >= 0])
        id_map[distinct_ids] = np.arange(len(distinct_ids))
        words = id_map[windows[windows >= 0]]
        pair_word_ids = id_map.take(self.owners)
        pairs = pair_word_ids[pair_word_ids >= 0], self.features[pair_word_ids >= 0]
        return (
            Spelling(words, np.array([0, len(words)]), len(distinct_ids), *pairs),
            id_map[windows],
        )

    def sum_per_word(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum ``feature_values`` over the features of each distinct word."""
        return _scatter_add(feature_values, self.features, self.owners, self.n_distinct)

    def sum_per_feature(self, word_values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``word_values`` over the distinct words that have each feature."""
        return _scatter_add(word_values, self.owners, self.features, n_features)

    def windows(self, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of word IDs as columns, right-padded with -1, and each window's text index."""
        word_counts = np.diff(self.offsets)
        last_starts = np.maximum(word_counts - length, 0)
        n_windows = np.where(word_counts > 0, -(-last_starts // stride) + 1, 0)
        text_indices = np.repeat(np.arange(len(word_counts)), n_windows)
        starts = self.offsets[text_indices] + np.minimum(
            stride * ranges(0, n_windows), last_starts[text_indices]
        )
        n_remaining = self.offsets[text_indices + 1] - starts
        rows = [
            np.where(i < n_remaining, self.words.take(starts + i, mode="clip"), -1)
            for i in range(length)
        ]
        return np.stack(rows), text_indices


def extract_feature_hashes(texts: pa.Array) -> np.ndarray:
    """Return the feature hashes of all distinct words in the texts, without deduplicating the hashes."""
    batches = _iter_feature_hashes(_dictionary_encode_words(texts)[0].dictionary)
    return np.concatenate([np.zeros(0, np.uint64), *(hashes for _, hashes in batches)])


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    chunks, word_counts = [], []
    for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
        words = Words.of(pc.utf8_lower(batch["text"]), SEPARATORS)
        word_bytes = np.frombuffer(
            words.data.tobytes().translate(None, SEPARATORS), np.uint8
        )
        chunks.append(to_binary_array(word_bytes, lengths_to_offsets(words.lengths)))
        word_counts.extend(words.counts.tolist())
    return pa.chunked_array(
        chunks, pa.binary()
    ).combine_chunks().dictionary_encode(), lengths_to_offsets(word_counts)


def _iter_feature_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word IDs and feature hashes for each batch of words."""
    for start in range(0, len(words), _WORDS_PER_BATCH):
        data, offsets = flatten_to_bytes(words[start : start + _WORDS_PER_BATCH])
        lengths = np.diff(offsets)
        word_ids = np.arange(start, start + len(offsets) - 1, dtype=np.int32)
        positions = ranges(0, lengths)
        hash_cumsum = np.append(
            np.uint64(0), np.cumsum(splitmix64(positions << 8 | data))
        )
        prefix_hashes = hash_cumsum[1:] - hash_cumsum[offsets[:-1]].repeat(lengths)
        ngram_hashes = splitmix64(
            ~(
                sliding_uint64(data)
                & LOW_BYTE_MASKS[
                    np.minimum(lengths.repeat(lengths) - positions, NGRAM_BYTES)
                ]
            )
        )
        pair_word_ids = np.concatenate([word_ids, *2 * [word_ids.repeat(lengths)]])
        yield pair_word_ids, np.concatenate(
            [splitmix64(np.diff(hash_cumsum[offsets])), prefix_hashes, ngram_hashes]
        )


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Sum ``values[sources]`` grouped by ``targets``."""
    batches = (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(sources), _PAIRS_PER_BATCH)
    )
    partial_sums = (
        np.bincount(targets[batch], values.take(sources[batch]), n_targets)
        for batch in batches
    )
    return sum(partial_sums, np.zeros(n_targets))
