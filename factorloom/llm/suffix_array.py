"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP arrays.

The induction scans follow the sequential algorithm, but process a contiguous block of filled slots per step,
so that they can be vectorized with NumPy.
"""

import numpy as np

from factorloom.llm.arrays import sliding_uint64, ranges, find_run_starts

_PENDING = -1
_BLOCK_BITS = 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The text must be unsigned and end with its only 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    order = _sort_lms_substrings(text, is_s_type, lms_positions)
    reduced_text = _rank_lms_substrings(text, lms_positions, order)
    if int(reduced_text.max()) + 1 < len(reduced_text):
        order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[order])


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its sorted predecessor.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position. Only
    the remaining, irreducible values need a direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(text))
    predecessors = np.zeros(len(text), np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    limits = len(text) - np.maximum(irreducible, predecessors[irreducible])
    match_ends = np.zeros(len(text), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], limits
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next suffix). The last suffix is S-type."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _sort_lms_substrings(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the sort order of the substrings between consecutive leftmost S-type (LMS) positions."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[
        _induced_sort(text, is_s_type, lms_positions[np.argsort(text[lms_positions])])
    ]
    return order[order >= 0]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. The ranks form the reduced text for the next recursion level."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_new = np.ones(len(order), bool)
    is_new[same_length] = (
        _common_prefix_lengths(
            text, starts[same_length - 1], starts[same_length], lengths[same_length]
        )
        < lengths[same_length]
    )
    ranks = np.cumsum(is_new) - 1
    reduced_text = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced_text[order] = ranks
    return reduced_text


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at the ends of their buckets, then induce the L-type and S-type suffixes."""
    sub_bucket_sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    sub_bucket_ends = np.cumsum(sub_bucket_sizes)
    bucket_starts = (sub_bucket_ends - sub_bucket_sizes)[::2].copy()
    bucket_ends = sub_bucket_ends[1::2]
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)

    # Suffix 0 induces nothing, so it is a safe placeholder for slots that stay empty.
    suffix_array = np.where(is_s_slot, 0, _PENDING)
    lms_counts = np.bincount(text[sorted_lms], minlength=len(bucket_ends))
    suffix_array[ranges(bucket_ends - lms_counts, lms_counts)] = sorted_lms
    _scan(suffix_array, text, bucket_starts, np.append(False, ~is_s_type[:-1]))

    reversed_array = np.where(is_s_slot, _PENDING, suffix_array)[::-1].copy()
    reversed_array[-1] = len(text) - 1
    _scan(
        reversed_array, text, len(text) - bucket_ends, np.append(False, is_s_type[:-1])
    )
    return reversed_array[::-1]


def _scan(
    suffix_array: np.ndarray,
    text: np.ndarray,
    bucket_heads: np.ndarray,
    should_induce: np.ndarray,
) -> None:
    """Scan left to right and, for each suffix ``i`` flagged in ``should_induce``, append ``i - 1`` to its bucket."""
    block_indices = np.arange(2**_BLOCK_BITS)
    cursor, block_size = 0, len(block_indices)
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + block_size]
        first_pending = block.argmin()
        if block[first_pending] == _PENDING:
            block = block[:first_pending]
        cursor = cursor + len(block)
        block_size = min(4 * len(block) + 1024, len(block_indices))

        induced = block.compress(should_induce.take(block)) - 1
        indices = block_indices[: len(induced)]
        keys = text.take(induced).astype(np.int64) << _BLOCK_BITS | indices
        keys.sort()
        symbols = keys >> _BLOCK_BITS
        run_start = indices.copy()
        run_start[1:] *= symbols[1:] != symbols[:-1]
        slots = bucket_heads.take(symbols) + indices - np.maximum.accumulate(run_start)
        suffix_array[slots] = induced.take(keys & len(block_indices) - 1)
        bucket_heads[symbols] = slots + 1


def _common_prefix_lengths(
    text: np.ndarray, first: np.ndarray, second: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of positions, capped at ``limits``. Compares eight bytes per step."""
    chunks = sliding_uint64(text.view(np.uint8))[:: text.itemsize].copy()
    lengths = np.empty(len(first), np.int64)
    active = np.arange(len(first))
    offset = 0
    while len(active):
        differences = chunks.take(first[active] + offset) ^ chunks.take(
            second[active] + offset
        )
        n_equal_bits = np.bitwise_count(~differences & differences - np.uint64(1))
        lengths[active] = offset + (n_equal_bits // (8 * text.itemsize)).astype(
            np.int64
        )
        offset += 8 // text.itemsize
        active = active[(differences == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)
