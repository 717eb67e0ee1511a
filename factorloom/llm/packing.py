"""Pack documents into training sequences in order, choosing cut points by dynamic programming.

The corpus is split into shards of consecutive ``doc_id`` and roughly equal size. Within a shard, the cuts exactly
minimize padding plus penalties. Shards depend only on the data, not its partitioning, so results are deterministic.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    iter_runs,
    slice_batches,
)
from factorloom.llm.corpus import sanitize_utf8, select_with_doc_id
from factorloom.llm.tokenizing import WordTokenizer, validate_tokenizer_definition
from factorloom.operators.skew import with_running_totals
from factorloom.sources.scratch import scratch_scope

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum number of shard ranges used as shuffle keys, which caps the broadcast range boundaries at 16 MB. Each range
# is sorted and then streamed one shard at a time, so this value affects neither the cuts nor task memory.
MAX_STRETCHES = 2**20

# Number of candidate cut points per sequence length inside a sentence that is too long for one sequence.
FORCED_CUTS_PER_SEQUENCE = 64

_SEQUENCE_BITS = 32
_POSITION_FIELDS = dict.fromkeys(("stretch_start", "doc_id", "n_bytes"), pa.int64())
_TOKENIZED_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "ids": pa.binary(), "sentence_lengths": pa.binary()}
)
_PIECE_INT_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECES_SCHEMA = pa.schema(
    {**dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()), "token_ids": pa.binary()}
)


@dataclass(frozen=True)
class Packing:
    """Packing configuration: sequence length, end-of-document token id, and cut penalties in padding tokens.

    Cuts between documents have no penalty. ``sentence_penalty`` applies to cuts between sentences of a document.
    ``forced_penalty`` applies to cuts inside a sentence, which are allowed only if it is longer than ``capacity``.
    """

    capacity: int = 1024
    end_id: int = 0
    sentence_penalty: int = 16
    forced_penalty: int = 64
    shard_bytes: int = 2**21

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.shard_bytes) < 1
            or min(self.end_id, self.sentence_penalty, self.forced_penalty) < 0
        ):
            raise ValueError(
                "capacity and shard_bytes must be positive, ids and penalties at least 0"
            )


def pack_documents(
    docs: DataFrame, packing: Packing = Packing(), tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with ``token_ids`` as little-endian uint32.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids increase with ``doc_id`` but are not consecutive. Null or
    empty text yields only ``end_id``, and long text spans multiple sequences. Rows with a duplicate ``doc_id`` are
    all packed and numbered by ``copy``. Rows with a null ``doc_id`` are dropped, and empty input gives empty output.
    ``tokenizer_path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    validate_tokenizer_definition(tokenizer_json)
    id_type = np.min_scalar_type(
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), packing.end_id)
    )

    texts = with_columns(
        select_with_doc_id(docs, sanitize_utf8()), n_bytes="octet_length(text) + 1L"
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, *_compute_shard_ranges(texts, packing.shard_bytes))
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize, shared, packing.end_id, id_type),
        from_arrow_schema(_TOKENIZED_SCHEMA),
    )

    window_sum = (
        "sum(n_bytes) OVER (PARTITION BY stretch_start ORDER BY doc_id RANGE {})"
    )
    n_bytes_before = f"stretch_start + {window_sum.format('UNBOUNDED PRECEDING')} - {window_sum.format('CURRENT ROW')}"
    sharded = with_columns(
        tokenized, shard=f"({n_bytes_before}) DIV {packing.shard_bytes}"
    )
    sorted_docs = sharded.sortWithinPartitions("stretch_start", "doc_id")
    return sorted_docs.mapInArrow(
        partial(_pack_shards, packing, id_type), from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = Packing.capacity
) -> DataFrame:
    """Concatenate pieces per sequence, zero-padding ``token_ids`` to ``capacity`` unless ``n_tokens`` is a power of two."""
    sorted_token_ids = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_token_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
    )
    padded_expr = (
        f"rpad(ids, int(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity})), X'00')"
    )
    return sequences.selectExpr(
        "sequence_id", "n_tokens", f"{padded_expr} AS token_ids"
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the cut positions, from 0 to the last position, that minimize padding plus penalties.

    Positions must be positive and increase in steps of at most ``capacity``. A sequence from i to j has padding
    capacity - (j - i), so cost(j) + j = capacity + penalty(j) + min(cost(i) + i) over j - capacity <= i < j.
    A monotonic queue gives this sliding-window minimum in amortized constant time.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        value, predecessors[position] = queue[0]
        value += capacity + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position))

    cuts = [queue[-1][1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _compute_shard_ranges(texts: DataFrame, shard_bytes: int) -> list[np.ndarray]:
    """Return the first ``doc_id`` and the starting byte offset in the corpus for each range of whole shards."""
    doc_sizes = texts.groupBy("doc_id").agg(*alias_exprs(n_bytes="sum(n_bytes)"))
    range_id_expr = f"n_bytes_before DIV {shard_bytes} DIV (n_bytes_total DIV {shard_bytes} DIV {MAX_STRETCHES} + 1)"
    with scratch_scope(texts.sparkSession):
        running_totals = with_running_totals(doc_sizes, [], ["doc_id"], ["n_bytes"])
        range_starts = (
            running_totals.groupBy(*alias_exprs(stretch=range_id_expr))
            .min("doc_id", "n_bytes_before")
            .drop("stretch")
        )
        return [np.sort(column.to_numpy()) for column in range_starts.toArrow().columns]


def _tokenize(
    shared: Broadcast, end_id: int, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in slice_batches(batches, "text", max_bytes=2**22):
        tokenizer_json, first_doc_ids, range_offsets = shared.value
        tokenizer = tokenizer or WordTokenizer(tokenizer_json)
        tokens = tokenizer.encode(batch["text"])

        token_ids = np.insert(tokens.ids.astype(id_type), tokens.offsets[1:], end_id)
        doc_offsets = tokens.offsets + np.arange(len(tokens.offsets))
        sentence_starts = tokens.sentence_starts + np.searchsorted(
            tokens.offsets[1:], tokens.sentence_starts
        )
        boundaries = np.sort(np.concatenate([doc_offsets, sentence_starts]))
        sentence_lengths = to_binary_array(
            np.diff(boundaries).astype(np.uint32),
            np.searchsorted(boundaries, doc_offsets),
        )
        range_indices = np.searchsorted(
            first_doc_ids[1:], batch["doc_id"].to_numpy(), side="right"
        )
        position_columns = (
            range_offsets[range_indices],
            batch["doc_id"],
            batch["n_bytes"],
        )
        yield pa.record_batch(
            [
                *position_columns,
                to_binary_array(token_ids, doc_offsets),
                sentence_lengths,
            ],
            _TOKENIZED_SCHEMA,
        )


def _find_allowed_cuts(
    sentence_lengths: np.ndarray, doc_ends: np.ndarray, packing: Packing
) -> tuple[list[int], list[int]]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    boundaries = lengths_to_offsets(sentence_lengths)
    step = max(1, packing.capacity // FORCED_CUTS_PER_SEQUENCE)
    n_forced_cuts = np.where(
        sentence_lengths > packing.capacity, (sentence_lengths - 1) // step, 0
    )
    forced_cuts = np.repeat(boundaries[:-1], n_forced_cuts) + step * ranges(
        1, n_forced_cuts
    )

    positions = np.sort(np.concatenate([boundaries[1:], forced_cuts]))
    penalties = np.full(len(positions), packing.sentence_penalty)
    penalties[np.searchsorted(positions, forced_cuts)] = packing.forced_penalty
    penalties[np.searchsorted(positions, doc_ends)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_shards(
    packing: Packing, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in iter_runs(batch["shard"].to_numpy())
    )
    for _, shard_batches in groupby(
        batch_slices, lambda batch_slice: batch_slice["shard"][0].as_py()
    ):
        yield from _pack_shard(
            pa.Table.from_batches(shard_batches), packing, id_type
        ).to_batches()


def _pack_shard(shard: pa.Table, packing: Packing, id_type: np.dtype) -> pa.Table:
    docs = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    id_bytes, byte_offsets = flatten_to_bytes(docs["ids"])
    doc_ids = docs["doc_id"].to_numpy()
    doc_offsets = byte_offsets // id_type.itemsize
    sentence_lengths = (
        flatten_to_bytes(docs["sentence_lengths"])[0].view(np.uint32).astype(np.int64)
    )
    cuts = np.array(
        find_optimal_cuts(
            *_find_allowed_cuts(sentence_lengths, doc_offsets[1:], packing),
            packing.capacity,
        )
    )

    boundaries = np.union1d(cuts, doc_offsets)
    doc_indices, sequence_indices = (
        np.searchsorted(starts, boundaries[:-1], side="right") - 1
        for starts in (doc_offsets, cuts)
    )
    copy_numbers = ranges(0, np.diff(find_run_starts(doc_ids), append=len(doc_ids)))
    pieces = {
        "doc_id": doc_ids[doc_indices],
        "copy": copy_numbers[doc_indices],
        "start": boundaries[:-1] - doc_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": (docs["shard"][0].as_py() << _SEQUENCE_BITS) + sequence_indices,
        "offset": boundaries[:-1] - cuts[sequence_indices],
        "token_ids": to_binary_array(id_bytes.view(id_type).astype("<u4"), boundaries),
    }
    return pa.table(pieces, _PIECES_SCHEMA)
