"""Vectorized NumPy helpers for text batches, so that tasks avoid Python loops over bytes or words."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_ROWS = 4096
WHITESPACE = string.whitespace.encode()

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``MAX_SLICE_ROWS`` rows and, excluding the last row, ``max_bytes`` of text."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for column in columns
        )
        sizes = np.maximum(sizes, -(-max_bytes // MAX_SLICE_ROWS))
        for start, stop in iter_runs(lengths_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and stop indices of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets in that buffer."""
    binary_array = texts.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of the values between consecutive offsets into a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as word spans in ``data``. Text i has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split non-null texts on ASCII separators, which must include the space character."""
        data, text_offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        in_word = data.tobytes().translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        packed_bytes = sliding_uint64(self.data)
        hashes = packed_bytes[self.starts] & LOW_BYTE_MASKS.take(
            self.lengths, mode="clip"
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * ranges(1, n_tail_blocks)
        tail_blocks = packed_bytes[
            self.starts[word_indices] + byte_offsets
        ] & LOW_BYTE_MASKS.take(self.lengths[word_indices] - byte_offsets, mode="clip")
        np.add.at(
            hashes, word_indices, splitmix64(tail_blocks + splitmix64(byte_offsets))
        )
        return splitmix64(hashes)
