"""Exact deduplication with Patricia tries.

Length and content hash are used only to co-locate identical texts in a partition. A trie then compares them byte
for byte, so hash collisions cannot merge distinct texts. A text that a task cannot resolve is deferred to another
pass as a single row with its count. This applies to subtrees spilled from a full trie and to hot texts salted
across several tasks. Deferred rows are written to shared storage, not to the task's local disk.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.arrays import slice_batches
from factorloom.llm.corpus import (
    select_with_doc_id,
    select_documents_by_id,
    stored_result,
    text_or_empty,
)
from factorloom.llm.radix_trie import RadixTrie, TerminalNode
from factorloom.sources.scratch import materialize

# Only texts above this fraction of all rows are salted, which bounds the size of the hot key broadcast.
MIN_HOT_KEY_FRACTION = 1e-5

_ROWS_PER_BATCH = 1024
_OWNERS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "owner": pa.int64(),
        "weight": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = 64 * 2**20,
    copies_per_task: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` per input row.

    Texts of any length are compared byte for byte, with null treated as empty. Other columns are ignored. Each
    duplicate group keeps its smallest or largest ``doc_id``. Repeated rows each count towards ``group_size`` and get
    the same result. Rows with a null ``doc_id`` are dropped, and empty input gives empty output. Each task's trie is
    limited to about ``trie_bytes``, and a text with more than ``copies_per_task`` copies may be split across tasks.
    Neither setting affects the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Tries keep the smallest ID. Bitwise NOT reverses the order and cannot overflow.
    order_key = F.col if keep == "smallest" else F.bitwise_not
    texts = select_with_doc_id(docs, text_or_empty().cast("binary").alias("content"))
    weighted_texts = texts.select(
        order_key("doc_id").alias("id"),
        F.lit(1).cast("long").alias("weight"),
        "content",
    )
    owners = stored_result(
        docs.sparkSession,
        lambda: _resolve_owners(weighted_texts, trie_bytes, max(copies_per_task, 2)),
    )
    return owners.select(
        order_key("id").alias("doc_id"),
        order_key("owner").alias("keep_id"),
        F.col("weight").alias("group_size"),
        F.expr("id = owner AS kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return one full row for each ``doc_id`` that ``find_exact_duplicates`` keeps."""
    return select_documents_by_id(docs, find_exact_duplicates(docs, keep).where("kept"))


def _resolve_owners(
    texts: DataFrame, trie_bytes: int, copies_per_task: int
) -> DataFrame:
    """Assign each row its group's canonical ID (``owner``) and total ``weight``, recursing until all are resolved."""
    partitioned = _partition_texts(texts, trie_bytes, copies_per_task)
    local_owners = materialize(
        partitioned.mapInArrow(
            partial(_iter_owner_batches, trie_bytes), from_arrow_schema(_OWNERS_SCHEMA)
        )
    )
    unresolved = local_owners.where("content IS NOT NULL").select(
        "id", "weight", "content"
    )
    if unresolved.isEmpty():
        return local_owners.drop("content")

    resolved = _resolve_owners(unresolved, trie_bytes, copies_per_task)
    final_owners = resolved.selectExpr(
        "id AS owner", "digest", "owner AS final_owner", "weight AS total"
    ).distinct()
    return local_owners.join(final_owners, ["owner", "digest"], "left").selectExpr(
        "id",
        "coalesce(final_owner, owner) AS owner",
        "coalesce(total, weight) AS weight",
        "digest",
    )


def _partition_texts(
    texts: DataFrame, trie_bytes: int, copies_per_task: int
) -> DataFrame:
    """Repartition by length and hash, targeting half-full tries. Hot keys are salted and flagged ``is_split``."""
    keyed = texts.withColumns(
        {"length": F.octet_length("content"), "hash": F.xxhash64("content")}
    )
    key_counts = materialize(
        keyed.groupBy("length", "hash").agg(F.count("*").alias("n"))
    )
    n_rows, n_bytes = key_counts.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(n * (length + 500)), 0)"
    ).first()

    hot_threshold = max(copies_per_task, ceil(n_rows * MIN_HOT_KEY_FRACTION))
    hot_keys = key_counts.where(F.col("n") > hot_threshold).select(
        "length", "hash", F.ceil(F.col("n") / hot_threshold).alias("n_parts")
    )
    with_salt_counts = keyed.join(F.broadcast(hot_keys), ["length", "hash"], "left")
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        min(n_rows, ceil(2 * n_bytes / trie_bytes)),
    )
    partitioned = with_salt_counts.repartition(
        n_partitions, "length", "hash", F.expr("pmod(xxhash64(id), n_parts)")
    )
    return partitioned.selectExpr(
        "id", "weight", "content", "n_parts IS NOT NULL AS is_split"
    )


def _iter_owner_batches(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for group in _group_texts(batches, trie_bytes)
        for row in _iter_member_rows(*group)
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), _OWNERS_SCHEMA)


def _group_texts(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[tuple[TerminalNode, bool]]:
    """Group a partition's identical texts, yielding ``(group, is_complete)`` pairs."""
    trie, split_texts = RadixTrie(), set()
    for batch in slice_batches(batches, "content"):
        for row_id, weight, content, is_split in zip(*batch.to_pydict().values()):
            if is_split:
                split_texts.add(content)
            if not trie.insert(content, row_id, weight):
                yield TerminalNode(content, row_id, weight, [row_id]), False
            while trie.n_bytes > trie_bytes and trie.n_strings > 1:
                yield from ((terminal, False) for terminal in trie.spill())
    yield from ((terminal, terminal.content not in split_texts) for terminal in trie)


def _iter_member_rows(group: TerminalNode, is_complete: bool) -> Iterator[tuple]:
    """Yield one row per group member. In an incomplete group, the owner's row retains the text for the next pass."""
    digest = hashlib.sha256(group.content).digest()
    for index, member_id in enumerate(sorted(group.members)):
        yield member_id, group.owner, group.weight, digest, (
            None if index or is_complete else group.content
        )
