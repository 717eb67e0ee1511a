"""Store a corpus as numbered, size-bounded chunks, one compressed row each, for tasks to process one at a time.

Chunks are built within the input partitions, without a shuffle. Each piece of text has a ``home``, the ID of the
document group that contains its full document, and a ``start`` offset within that group. Short documents share a
single-chunk group. A long document forms its own group and is split into overlapping chunks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.arrays import flatten_to_bytes, lengths_to_offsets, iter_runs
from factorloom.sources.scratch import materialize

PIECES_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "content": pa.binary(),
    }
)
_STORED_CHUNK_SCHEMA = pa.schema(
    {"task": pa.int64(), "turn": pa.int64(), "home": pa.int64(), "pieces": pa.binary()}
)

# Per-row overhead added to the text size, which bounds the number of empty rows in a chunk.
_ROW_BYTES = 32

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Chunk:
    """Pieces of text concatenated into one byte buffer."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    homes: np.ndarray
    home_starts: np.ndarray

    @classmethod
    def all_of(cls, rows: pa.Table | pa.RecordBatch) -> Iterator["Chunk"]:
        """Deserialize stored rows into chunks, one at a time."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for chunk_id, serialized in zip(rows["chunk"].to_pylist(), rows["pieces"]):
            *int_columns, content = (
                pa.ipc.open_stream(serialized.as_buffer(), options=options)
                .read_all()
                .columns
            )
            group_ids, doc_ids, starts = (column.to_numpy() for column in int_columns)
            yield cls(chunk_id, doc_ids, *flatten_to_bytes(content), group_ids, starts)


@dataclass(frozen=True)
class Chunks:
    """Materialized ``rows`` of ``chunk``, ``pieces`` and the first piece's ``home``. Chunks are numbered from 0."""

    rows: DataFrame
    count: int

    @classmethod
    def of_documents(cls, texts: DataFrame, chunk_bytes: int, overlap: int) -> "Chunks":
        """Build chunks from rows of ``doc_id`` and binary ``content``."""
        return cls._store(texts, partial(_split_documents, chunk_bytes, overlap))

    @classmethod
    def of_pieces(cls, pieces: DataFrame, chunk_bytes: int) -> "Chunks":
        """Build chunks from short pieces in ``PIECES_SCHEMA``, which may belong to any document groups."""
        return cls._store(
            pieces.select(*PIECES_SCHEMA.names),
            partial(_group_rows_into_chunks, chunk_bytes),
        )

    @classmethod
    def _store(
        cls, df: DataFrame, chunker: Callable[[Batches], Iterator[pa.Table]]
    ) -> "Chunks":
        stored = materialize(
            df.mapInArrow(
                lambda batches: _serialize_chunks(chunker(batches)),
                from_arrow_schema(_STORED_CHUNK_SCHEMA),
            )
        )
        # Small enough to broadcast: one short row per task that wrote chunks.
        task_offsets = (
            stored.groupBy("task")
            .count()
            .selectExpr("task", "sum(count) OVER (ORDER BY task) - count AS first")
        )
        numbered = stored.join(F.broadcast(task_offsets), "task").selectExpr(
            "first + turn AS chunk", "home", "pieces"
        )
        return cls(numbered, stored.count())


def reassemble_documents(
    group_rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document IDs, concatenated bytes and offsets from all stored rows of one document group."""
    if len(group_rows) == 1:
        (chunk,) = Chunk.all_of(group_rows)
        return chunk.doc_ids, chunk.data, chunk.offsets
    data = bytearray()
    for chunk in Chunk.all_of(group_rows.sort_by("chunk")):
        data[chunk.home_starts[0] :] = chunk.data.data
    return chunk.doc_ids, np.frombuffer(data, np.uint8), np.array([0, len(data)])


def _group_rows_into_chunks(chunk_bytes: int, batches: Batches) -> Iterator[pa.Table]:
    """Greedily pack consecutive rows into chunks. An oversized row gets its own chunk."""
    buffered, remaining_bytes = [], chunk_bytes
    for batch in batches:
        is_chunk_start = np.zeros(len(batch), int)
        for row_index, size in enumerate(
            (pc.binary_length(batch["content"]).to_numpy() + _ROW_BYTES).tolist()
        ):
            if size > remaining_bytes:
                is_chunk_start[row_index], remaining_bytes = 1, chunk_bytes
            remaining_bytes -= size
        for start, stop in iter_runs(is_chunk_start.cumsum()):
            if is_chunk_start[start] and buffered:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch[start:stop])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _split_documents(
    chunk_bytes: int, overlap: int, batches: Batches
) -> Iterator[pa.Table]:
    for group_id, docs in enumerate(
        _group_rows_into_chunks(chunk_bytes, batches),
        TaskContext.get().partitionId() << 32,
    ):
        if len(docs) > 1:
            starts = lengths_to_offsets(pc.binary_length(docs["content"]).to_numpy())[
                :-1
            ]
            yield pa.table(
                [np.full(len(docs), group_id), docs["doc_id"], starts, docs["content"]],
                PIECES_SCHEMA,
            )
            continue
        text = docs["content"][0].as_buffer()
        for start in range(0, max(len(text) - overlap, 1), chunk_bytes):
            piece = text[start : start + chunk_bytes + overlap].to_pybytes()
            yield pa.table(
                [[group_id], docs["doc_id"], [start], [piece]], PIECES_SCHEMA
            )


def _serialize_chunks(chunks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk_index, pieces in enumerate(chunks):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pieces.schema, options=options) as writer:
            writer.write_table(pieces.combine_chunks())
        row = (
            TaskContext.get().partitionId(),
            chunk_index,
            pieces["home"][0].as_py(),
            sink.getvalue().to_pybytes(),
        )
        yield pa.record_batch([[value] for value in row], _STORED_CHUNK_SCHEMA)
