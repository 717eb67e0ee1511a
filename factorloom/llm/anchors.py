"""Find candidate duplicate passages in a corpus and assign all copies of each the same grouping key.

A window's anchor is its minimizer: the minimum hash of its short substrings. Identical windows have the same
anchor, and adjacent windows usually share one. Only anchors are counted across the corpus.
A window whose anchor occurs in a single document cannot be a cross-document duplicate. The rest are routed to
the text block where their anchor first occurs, so a copied passage is shuffled in long fragments and co-located
with its original. A hash collision only causes extra text to be routed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    sliding_uint64,
    flatten_to_bytes,
    splitmix64,
    ranges,
    find_run_starts,
)
from factorloom.llm.chunks import Batches, Chunk, Chunks
from factorloom.llm.post import BUNDLE_SCHEMA, Post

BLOCK_BYTES = 1024
MAX_FRAGMENT_WINDOWS = 4096

_STEP_BYTES = 2**15
_SPLIT_BITS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Anchors are shuffled as packed binary arrays, with one row per chunk and bucket.
_ANCHOR_STATS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "tags": pa.binary(),
        "blocks": pa.binary(),
        "tallies": pa.binary(),
    }
)
_ROUTES_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "keys": pa.binary(), "routes": pa.binary()}
)
_FRAGMENT_INT_FIELDS = dict.fromkeys(("place", "home", "doc_id", "start"), pa.int64())
_FRAGMENTS_SCHEMA = pa.schema(
    {**_FRAGMENT_INT_FIELDS, "is_split": pa.bool_(), "content": pa.binary()}
)


@dataclass(frozen=True)
class AnchorConfig:
    """The window size and anchor substring length, both in bytes, and the number of anchor hash buckets."""

    window: int
    length: int
    n_buckets: int


@dataclass(frozen=True)
class _Runs:
    """Runs of consecutive windows in a chunk that share an anchor. A key is the bucket followed by a 32-bit tag."""

    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    segments: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, config: AnchorConfig) -> "_Runs":
        window = config.window
        n_windows = np.maximum(np.diff(chunk.offsets) - window + 1, 0)
        n_segments = -(-n_windows // MAX_FRAGMENT_WINDOWS)
        segment_starts = np.repeat(
            chunk.offsets[:-1], n_segments
        ) + MAX_FRAGMENT_WINDOWS * ranges(0, n_segments)
        window_ends = chunk.offsets[:-1] + n_windows

        is_start = np.zeros(len(chunk.data) + 1, bool)
        is_start[segment_starts] = is_start[window_ends] = True
        hashes = [np.zeros(0, np.uint64)]
        for offset in range(0, len(chunk.data) - window + 1, _STEP_BYTES):
            min_hashes = _window_min_hashes(
                chunk.data[offset : offset + _STEP_BYTES + window - 1],
                window,
                config.length,
            )
            is_start[offset + find_run_starts(min_hashes)] = True
            hashes.append(
                min_hashes.compress(is_start[offset : offset + len(min_hashes)])
            )

        anchor_hashes = splitmix64(np.concatenate(hashes))
        bounds = np.flatnonzero(is_start)
        pieces = (
            np.searchsorted(chunk.offsets, bounds[: len(anchor_hashes)], side="right")
            - 1
        )
        valid_runs = np.flatnonzero(bounds[: len(anchor_hashes)] < window_ends[pieces])
        keys = (anchor_hashes[valid_runs] % np.uint64(config.n_buckets << 32)).view(
            np.int64
        )
        segments = np.searchsorted(segment_starts, bounds[valid_runs], side="right")
        return cls(
            keys,
            bounds[valid_runs],
            bounds[valid_runs + 1],
            segments,
            pieces[valid_runs],
        )


def find_shared_fragments(
    chunks: Chunks, config: AnchorConfig, copies_per_group: int, max_fan_out: int
) -> DataFrame:
    """Return fragments covering every window that may occur in multiple documents, with a grouping key ``place``.

    A fragment's ``home`` and ``start`` have the same meaning as for its source piece. All occurrences of a window get
    the same ``place`` unless ``is_split`` is set: an anchor with more than ``copies_per_group`` occurrences is salted
    across as many groups as needed. Each chunk emits an anchor only once, regardless of its frequency.
    """
    stats_exchange, routes_exchange = (
        Post.between(schema, chunks.count, max_fan_out)
        for schema in (_ANCHOR_STATS_SCHEMA, _ROUTES_SCHEMA)
    )

    def emit_anchor_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in Chunk.all_of(batch)):
            yield from stats_exchange.send(
                _collect_anchor_stats(chunk, config), chunk.number
            ).to_batches()

    def route_bucket(bucket: pa.Table) -> pa.Table:
        return routes_exchange.send(
            _route_anchors(stats_exchange.open(bucket), copies_per_group),
            bucket["address"][0].as_py(),
        )

    def extract_fragments(rows: pa.Table) -> pa.Table:
        (chunk,) = Chunk.all_of(rows.select(["chunk", "pieces"]).drop_null())
        route_bundles = rows.select(["bundle"]).drop_null()
        return (
            _build_fragments(chunk, routes_exchange.open(route_bundles), config)
            if len(route_bundles)
            else _FRAGMENTS_SCHEMA.empty_table()
        )

    anchor_stats = stats_exchange.deliver(
        chunks.rows.mapInArrow(emit_anchor_stats, from_arrow_schema(BUNDLE_SCHEMA))
    )
    routes = routes_exchange.deliver(
        anchor_stats.groupBy("address").applyInArrow(
            route_bucket, from_arrow_schema(BUNDLE_SCHEMA)
        )
    )
    chunks_and_routes = chunks.rows.unionByName(
        routes.selectExpr("address AS chunk", "bundle"), allowMissingColumns=True
    )
    return chunks_and_routes.groupBy("chunk").applyInArrow(
        extract_fragments, from_arrow_schema(_FRAGMENTS_SCHEMA)
    )


def gather_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract possibly overlapping byte ranges into a binary array."""
    # Copy to bytes: PyArrow never releases a memoryview it converts, which would leak the underlying buffer.
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def _window_min_hashes(data: np.ndarray, window: int, length: int) -> np.ndarray:
    """Return the minimum hash of the ``length``-byte substrings in each window."""
    packed_bytes = sliding_uint64(data) & LOW_BYTE_MASKS[min(length, 8)]
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes ^= hashes >> np.uint64(32)
        hashes += packed_bytes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    n_covered, n_substrings = 1, window - length + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _collect_anchor_stats(chunk: Chunk, config: AnchorConfig) -> pa.Table:
    """Return a chunk's distinct anchors with their first block and a tally: 2 * count, plus 1 if in multiple documents."""
    runs = _Runs.of(chunk, config)
    order = np.argsort(runs.keys)
    group_starts = find_run_starts(runs.keys[order])
    keys = runs.keys[order[group_starts]]
    doc_ids = chunk.doc_ids[runs.pieces[order]]
    blocks = np.minimum.reduceat(runs.starts[order], group_starts) // BLOCK_BYTES
    counts = np.add.reduceat(
        ((runs.stops - runs.starts) // (config.window + 1) + 1)[order], group_starts
    )
    tallies = 2 * counts + (
        np.minimum.reduceat(doc_ids, group_starts)
        < np.maximum.reduceat(doc_ids, group_starts)
    )

    bucket_starts = find_run_starts(keys >> 32)
    columns = (
        keys.astype(np.uint32),
        blocks.astype(np.uint16),
        tallies.astype(np.uint32),
    )
    packed = [
        to_binary_array(column, np.append(bucket_starts, len(keys)))
        for column in columns
    ]
    return pa.table(
        [keys[bucket_starts] >> 32, np.full(len(bucket_starts), chunk.number), *packed],
        _ANCHOR_STATS_SCHEMA,
    )


def _route_anchors(bucket: pa.Table, copies_per_group: int) -> pa.Table:
    """Return the routes of each chunk's shared anchors. A route packs the first block and log2 of the salt count."""
    tag_bytes, byte_offsets = flatten_to_bytes(bucket["tags"])
    tags = tag_bytes.view(np.uint32)
    chunk_ids = np.repeat(bucket["chunk"].to_numpy(), np.diff(byte_offsets) // 4)
    order = np.argsort(tags)
    group_starts = find_run_starts(tags[order])
    n_chunks = np.diff(group_starts, append=len(tags))
    blocks = (chunk_ids << 16 | flatten_to_bytes(bucket["blocks"])[0].view(np.uint16))[
        order
    ]
    tallies = (
        flatten_to_bytes(bucket["tallies"])[0].view(np.uint32)[order].astype(np.int64)
    )

    is_shared = (n_chunks > 1) | (tallies[group_starts] % 2 == 1)
    salt_bits = np.ceil(
        np.log2(
            np.maximum(
                np.add.reduceat(tallies // 2, group_starts) / copies_per_group, 1
            )
        )
    )
    anchor_routes = np.minimum.reduceat(
        blocks, group_starts
    ) << _SPLIT_BITS | salt_bits.astype(np.int64)
    routes = np.empty(len(tags), np.int64)
    routes[order] = np.repeat(np.where(is_shared, anchor_routes, -1), n_chunks)

    shared_indices = np.flatnonzero(routes >= 0)
    keys = tags[shared_indices].astype(np.int64) + (bucket["bucket"][0].as_py() << 32)
    chunk_starts = find_run_starts(chunk_ids[shared_indices])
    packed = [
        to_binary_array(column, np.append(chunk_starts, len(shared_indices)))
        for column in (keys, routes[shared_indices])
    ]
    return pa.table([chunk_ids[shared_indices[chunk_starts]], *packed], _ROUTES_SCHEMA)


def _build_fragments(
    chunk: Chunk, route_table: pa.Table, config: AnchorConfig
) -> pa.Table:
    """Merge adjacent runs with the same route into fragments."""
    keys, known_routes = (
        flatten_to_bytes(route_table[name])[0].view(np.int64)
        for name in ("keys", "routes")
    )
    runs = _Runs.of(chunk, config)
    routes = np.append(known_routes, -1)[
        pc.index_in(runs.keys, pa.array(keys)).fill_null(-1).to_numpy()
    ]

    bounds = np.append(find_run_starts(routes, runs.segments), len(routes))
    shared_indices = np.flatnonzero(routes[bounds[:-1]] >= 0)
    first_runs = bounds[shared_indices]
    last_runs = bounds[shared_indices + 1] - 1
    pieces = runs.pieces[first_runs]
    n_salts = 1 << (routes[first_runs] % 2**_SPLIT_BITS)
    salts = splitmix64(runs.segments[first_runs] + (chunk.number << 32)) % n_salts.view(
        np.uint64
    )
    fragments = {
        "place": (splitmix64(routes[first_runs]) + salts).view(np.int64),
        "home": chunk.homes[pieces],
        "doc_id": chunk.doc_ids[pieces],
        "start": runs.starts[first_runs]
        - chunk.offsets[pieces]
        + chunk.home_starts[pieces],
        "is_split": n_salts > 1,
        "content": gather_spans(
            chunk.data,
            runs.starts[first_runs],
            runs.stops[last_runs] + config.window - 1,
        ),
    }
    return pa.table(fragments, _FRAGMENTS_SCHEMA)
