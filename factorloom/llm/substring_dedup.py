"""Substring deduplication with sharded suffix arrays: remove passages that occur in an earlier document.

``anchors`` routes all occurrences of a window to the same partition key (``place``), so shards need no merging.
Each shard builds a suffix array by induced sorting and groups equal windows by longest common prefix (LCP).
Occurrences outside a group's earliest document are removed. Hot keys are split into several parts, which leaves
the first occurrence in each part unresolved. A second pass searches those with each window as its own anchor.
Anything that pass still has to split (text with millions of copies) is resolved by aggregating on the window bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.anchors import AnchorConfig, gather_spans, find_shared_fragments
from factorloom.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    find_run_starts,
    iter_runs,
)
from factorloom.llm.chunks import Chunks, reassemble_documents
from factorloom.llm.corpus import select_with_doc_id, stored_result, text_or_empty
from factorloom.llm.suffix_array import permuted_lcp, build_suffix_array
from factorloom.operators.skew import with_group_aggregates
from factorloom.session import settings_changed

# A span within its ``home`` chunk. Non-null content marks it as unresolved; null content marks it for removal.
_MATCH_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "content": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

# Spark's default batch sizes would buffer all of a task's text at once: on-heap, twice off-heap, and in the worker.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}

# Using one anchor per window takes up to this many times the memory of regular anchoring.
_UNRESOLVED_COST = 16


@dataclass(frozen=True)
class ShardingConfig:
    """Per-task limits: document bytes per chunk, bytes per suffix array, and copies of a passage per partition key.

    Each chunk emits its anchors in at most ``max_fan_out`` rows. None of these settings affect the result.
    """

    chunk_bytes: int = 2**22
    shard_bytes: int = 2**20
    copies_per_place: int = 1024
    max_fan_out: int = 512

    def __post_init__(self) -> None:
        if not _UNRESOLVED_COST <= self.chunk_bytes <= 2**25 or self.max_fan_out < 2:
            raise ValueError(
                f"chunk_bytes must lie from {_UNRESOLVED_COST} to 2 ** 25, and max_fan_out be at least 2"
            )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for each input row.

    A UTF-8 byte is removed if it is covered by a substring of ``min_length`` bytes that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched against the original input and never cross documents. A span
    boundary may fall inside a multibyte character. Nothing is removed from null or short texts, and long texts are
    searched in overlapping chunks. Rows sharing a ``doc_id`` are not deduplicated against each other, and each gets
    its own output row. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input produces
    empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts_df = select_with_doc_id(docs, text_or_empty().cast("binary").alias("content"))
    anchor_length = min_length // 16 * 8 or max(min_length // 2, 1)

    def find_spans() -> DataFrame:
        first_pass_df = _find_matches(chunks, min_length, anchor_length, sharding)
        unresolved_chunks = Chunks.of_pieces(
            first_pass_df.where("content IS NOT NULL"),
            sharding.chunk_bytes // _UNRESOLVED_COST,
        )
        second_pass_df = _find_matches(
            unresolved_chunks, min_length, min_length, sharding
        )
        confirmed_df = (
            first_pass_df.union(second_pass_df)
            .where("content IS NULL")
            .select("home", "start", "stop")
        )
        return confirmed_df.union(
            _find_duplicate_windows(
                second_pass_df.where("content IS NOT NULL"), min_length
            )
        )

    with settings_changed(docs.sparkSession, _SMALL_BATCH_CONF):
        chunks = Chunks.of_documents(
            texts_df, sharding.chunk_bytes, overlap=min_length - 1
        )
        spans_df = stored_result(docs.sparkSession, find_spans)
    combined_df = chunks.rows.unionByName(spans_df, allowMissingColumns=True)
    return combined_df.groupBy("home").applyInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_matches(
    chunks: Chunks, window_size: int, anchor_length: int, sharding: ShardingConfig
) -> DataFrame:
    """Run the suffix array search on all candidate shared fragments and materialize the matches."""

    def search(fragments: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _search_fragments(fragments, window_size, sharding.shard_bytes)
        )

    anchor_config = AnchorConfig(window_size, anchor_length, max(chunks.count, 1))
    fragments_df = find_shared_fragments(
        chunks, anchor_config, sharding.copies_per_place, sharding.max_fan_out
    )
    buckets = fragments_df.groupBy(F.pmod("place", anchor_config.n_buckets))
    return stored_result(
        fragments_df.sparkSession,
        lambda: buckets.applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA)),
    )


def _find_duplicate_windows(unresolved_df: DataFrame, window_size: int) -> DataFrame:
    """Return the windows of unresolved spans that also occur in an unresolved span of an earlier document."""
    windows_df = unresolved_df.selectExpr(
        "*", f"explode(sequence(0, length(content) - {window_size})) AS shift"
    ).selectExpr(
        "home",
        "doc_id",
        "start + shift AS start",
        f"substring(content, shift + 1, {window_size}) AS bytes",
    )
    with_earliest_df = with_group_aggregates(
        windows_df, ["bytes"], "home, start", earliest="min(doc_id)"
    )
    return with_earliest_df.where("doc_id > earliest").selectExpr(
        "home", "start", f"start + {window_size} AS stop"
    )


def _search_fragments(
    fragments: pa.Table, window_size: int, shard_bytes: int
) -> Iterator[pa.Table]:
    """Search fragments shard by shard. Exact duplicates of an earlier document's fragment match without a search."""
    fragments = fragments.sort_by("place").combine_chunks()
    doc_ids = fragments["doc_id"].to_numpy()
    content_ids = fragments["content"].chunk(0).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(content_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    lengths = np.diff(flatten_to_bytes(fragments["content"])[1])
    yield _build_match_table(
        fragments, np.flatnonzero(is_duplicate), 0, lengths[is_duplicate]
    )

    for shard in _split_into_shards(
        fragments.filter(~is_duplicate),
        lengths_to_offsets(lengths[~is_duplicate]),
        shard_bytes,
    ):
        yield from _search_shard(shard, window_size)


def _split_into_shards(
    fragments: pa.Table, offsets: np.ndarray, shard_bytes: int
) -> Iterator[pa.Table]:
    """Split at ``place`` key boundaries. Groups over half a shard may split at any row and are flagged ``is_split``."""
    group_starts = np.append(
        find_run_starts(fragments["place"].to_numpy()), len(fragments)
    )
    is_large = np.repeat(
        2 * np.diff(offsets[group_starts]) > shard_bytes, np.diff(group_starts)
    )
    positions = np.where(
        is_large,
        offsets[:-1],
        np.repeat(offsets[group_starts[:-1]], np.diff(group_starts)),
    )
    is_split = pa.array(fragments["is_split"].to_numpy() | is_large)
    flagged = fragments.drop_columns("is_split").append_column("is_split", is_split)
    return (
        flagged[start:stop] for start, stop in iter_runs(2 * positions // shard_bytes)
    )


def _search_shard(fragments: pa.Table, window_size: int) -> Iterator[pa.Table]:
    """Yield the runs of windows duplicated from an earlier document, then the runs that remain unresolved."""
    data, offsets = flatten_to_bytes(fragments["content"])
    text = _encode_with_separators(data, offsets)
    starts = offsets + np.arange(len(offsets))
    sizes = np.diff(starts)
    is_duplicate = _duplicate_window_mask(
        text,
        np.append(np.repeat(fragments["doc_id"].to_numpy(), sizes), 0),
        window_size,
    )[:-1]
    unresolved_ends = np.where(
        fragments["is_split"].to_numpy(), starts[1:] - window_size, 0
    )
    is_unresolved = ~is_duplicate & (
        np.arange(len(is_duplicate)) < np.repeat(unresolved_ends, sizes)
    )

    for mask in (is_duplicate, is_unresolved):
        run_starts, run_ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(starts, run_starts, side="right") - 1
        lengths = run_ends - run_starts + window_size - 1
        content = (
            gather_spans(data, run_starts - rows, run_starts - rows + lengths)
            if mask is is_unresolved
            else None
        )
        yield _build_match_table(
            fragments, rows, run_starts - starts[rows], lengths, content
        )


def _encode_with_separators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode bytes as symbols starting at 2, with separator 1 after each fragment and sentinel 0 at the end."""
    codes = np.cumsum(np.bincount(data) > 0) + 1
    symbols = codes.astype(np.min_scalar_type(codes[-1]))[data]
    return np.pad(np.insert(symbols, offsets[1:], 1), (0, 1))


def _duplicate_window_mask(
    text: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the positions whose window fits within its fragment and also occurs in an earlier document."""
    suffix_array = build_suffix_array(text)
    separators = np.flatnonzero(text <= 1)
    remaining_lengths = np.repeat(
        separators, np.diff(separators, prepend=-1)
    ) - np.arange(len(text))
    is_group_start = (
        np.minimum(permuted_lcp(text, suffix_array), remaining_lengths) < window_size
    )
    group_starts = np.flatnonzero(is_group_start[suffix_array])
    suffix_doc_ids = doc_ids[suffix_array]
    is_duplicate = np.empty(len(text), bool)
    is_duplicate[suffix_array] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return is_duplicate


def _build_match_table(
    fragments: pa.Table,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray,
    content: pa.Array | None = None,
) -> pa.Table:
    home_ids, doc_ids, starts = (
        fragments[name].to_numpy()[rows] for name in ("home", "doc_id", "start")
    )
    content = pa.nulls(len(rows), pa.binary()) if content is None else content
    return pa.table(
        [home_ids, doc_ids, starts + offsets, starts + offsets + lengths, content],
        _MATCH_SCHEMA,
    )


def _remove_spans(home: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document of one ``home`` group and remove them from the text."""
    doc_ids, data, offsets = reassemble_documents(
        home.select(["chunk", "pieces"]).drop_null()
    )
    starts, stops = (
        np.sort(home[name].drop_null().to_numpy()) for name in ("start", "stop")
    )
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    rows = rows[is_new_span]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    is_kept = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    list_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    kept_bytes = to_binary_array(
        data[is_kept], offsets - lengths_to_offsets(stops - starts)[list_offsets]
    )
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], fields=list(_SPAN_TYPE)
    )
    spans_per_doc = pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), relative_spans
    )
    return pa.table(
        [doc_ids, np.diff(offsets), spans_per_doc, kept_bytes], _RESULT_SCHEMA
    )
