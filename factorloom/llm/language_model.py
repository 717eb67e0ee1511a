"""A trigram language model trained on the full trusted corpus, with its counts sharded across the cluster.

Each word is assigned a shard range proportional to its frequency, and trigrams are partitioned by their middle word.
A frequent word spans many shards. Within that range, trigrams are hashed by their first word and bigrams by their
last, so no single shard holds all of the word's bigrams. Its context totals are broadcast as one row instead.

The vocabulary size is unbounded. Only the most frequent words are collected and broadcast. The remaining rare
words stay in a lookup table that is joined with the texts, and each maps to a single shard.
"""

from collections.abc import Iterable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.expressions import alias_exprs
from factorloom.llm.arrays import (
    WHITESPACE,
    Words,
    splitmix64,
    lengths_to_offsets,
    ranges,
    iter_runs,
    slice_batches,
)
from factorloom.llm.corpus import sanitize_utf8, broadcast_with_code, stored_result
from factorloom.llm.kneser_ney import (
    BYTE_PLANES_TYPE,
    Counts,
    UnigramRule,
    estimate_discounts,
    decode_byte_planes,
    encode_byte_planes,
)
from factorloom.sources.scratch import materialize, scratch_scope

SEPARATORS = WHITESPACE + b".,;:!?"
START, END, UNKNOWN, FIRST_WORD = range(4)

# Minimum count for a word to enter the vocabulary, so that the unknown token also occurs in training.
MIN_WORD_COUNT = 2
MIN_SHARDS, MAX_SHARDS = 64, 2**20
SLICE_BYTES = 2**22

# Each shard's counts are aggregated in two stages: within groups of this many tasks, then across groups.
_FAN_IN = 256

# Each row packs ``n`` entries of one shard: three word ids and their values, such as a count.
PACKED_NGRAMS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "n": pa.int64(), "planes": BYTE_PLANES_TYPE}
)

# Each row packs the ``n`` words of a slice of texts. Words that are not broadcast index into the hashes in ``wanted``.
_LONG_LIST_TYPE = pa.list_(pa.int64())
_ENCODED_SLICE_SCHEMA = pa.schema(
    {
        "doc_ids": _LONG_LIST_TYPE,
        "lengths": _LONG_LIST_TYPE,
        "n": pa.int64(),
        "planes": BYTE_PLANES_TYPE,
        "wanted": _LONG_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the frequent words in descending frequency, and the start of each word id's shard range.

    Rare words have ids starting at ``first_rare`` and share the last range.
    """

    hashes: np.ndarray
    n_known_words: int
    n_unknown_words: int
    edges: np.ndarray

    @property
    def first_rare(self) -> int:
        """The first rare word id, which follows the ids of the frequent words."""
        return FIRST_WORD + len(self.hashes)

    @property
    def n_shards(self) -> int:
        """The total number of shards."""
        return int(self.edges[-1]) + 1

    def shards(
        self, middle_ids: np.ndarray, fraction: np.ndarray | float
    ) -> np.ndarray:
        """Return the shard at ``fraction`` of each word's shard range. A rare word always maps to the same shard."""
        fraction = np.full(len(middle_ids), fraction)
        is_rare = middle_ids >= self.first_rare
        fraction[is_rare] = splitmix64(middle_ids[is_rare]) / 2.0**64
        range_idx = np.minimum(middle_ids, self.first_rare)
        return (
            self.edges[range_idx] + fraction * np.diff(self.edges)[range_idx]
        ).astype(np.int64)

    def shards_of(self, trigrams: np.ndarray, order: int = 3) -> np.ndarray:
        """Return the shard of each trigram, or of its trailing bigram if ``order`` is 2."""
        return self.shards(
            trigrams[1], splitmix64(trigrams[0 if order == 3 else 2]) / 2.0**64
        )

    def is_spread(self, word_ids: np.ndarray) -> np.ndarray:
        """Return whether each word spans multiple shards."""
        return np.append(np.diff(self.edges[:-1].astype(np.int64)) > 0, False).take(
            word_ids, mode="clip"
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: packed ``counts`` by ``shard`` and ``order``, unigram probabilities and per-order discounts.

    ``unigrams`` covers the ids below ``vocabulary.first_rare``. For each rare word, ``rare_words`` holds the hash
    ``word``, the ``id`` and the continuation count ``n_before``, which ``unigram_rule`` converts to a probability.
    ``context_totals`` has one row per frequent word: its total bigram count, and its number of bigrams with counts
    of 1, 2 and 3+.

    The unknown token's probability is split equally among the out-of-vocabulary words in the trusted corpus, and
    an unseen word gets the same probability as one of those words.
    """

    vocabulary: Vocabulary
    rare_words: DataFrame
    unigrams: np.ndarray
    unigram_rule: UnigramRule
    discounts: dict[int, np.ndarray]
    context_totals: np.ndarray
    counts: DataFrame


def train_language_model(
    trusted: DataFrame, broadcast_words: int = 2**17, shard_words: int = 10**6
) -> LanguageModel:
    """Train a trigram model on the full ``text`` of every row, including duplicates. Texts without words are ignored.

    The vocabulary contains all words that occur at least ``MIN_WORD_COUNT`` times. Up to ``broadcast_words`` of them
    are broadcast and the rest are looked up with a join. Each shard holds the counts for about ``shard_words``
    tokens. Neither setting affects the probabilities. An empty corpus gives a uniform model.
    """
    spark = trusted.sparkSession
    outer_context = copy_context()
    texts = trusted.select(F.lit(0).cast("long").alias("doc_id"), sanitize_utf8())

    def count_ngrams() -> DataFrame:
        schema = from_arrow_schema(PACKED_NGRAMS_SCHEMA)
        encoded = encode(
            texts, vocabulary_bc, rare_ids.withColumn("n_before", F.lit(0))
        )
        trigrams = materialize(
            _merge_counts(
                encoded.mapInArrow(partial(_count_trigrams, vocabulary_bc), schema)
            )
        )
        bigrams = _merge_counts(
            trigrams.mapInArrow(partial(_count_continuations, vocabulary_bc), schema)
        )
        return trigrams.withColumn("order", F.lit(3)).union(
            bigrams.withColumn("order", F.lit(2))
        )

    with scratch_scope(spark):
        vocabulary, rare_ids = _build_vocabulary(texts, broadcast_words, shard_words)
        vocabulary_bc = broadcast_with_code(spark, vocabulary)
        counts = outer_context.run(stored_result, spark, count_ngrams)
        shard_stats = counts.mapInArrow(
            partial(_summarize_counts, vocabulary_bc), "order long, entry long, n long"
        )
        stats = stored_result(
            spark,
            lambda: shard_stats.groupBy("order", "entry").agg(*alias_exprs(n="sum(n)")),
        )
        continuation_counts = stats.where(F.col("order") == 1).selectExpr(
            "entry AS id", "n AS n_before"
        )
        rare_words = outer_context.run(
            stored_result, spark, lambda: rare_ids.join(continuation_counts, "id")
        )
        histogram = _collect_sorted_columns(
            continuation_counts.groupBy("n_before").count(), "n_before"
        )
        driver_stats = stats.where(
            (F.col("order") != 1) | (F.col("entry") < vocabulary.first_rare)
        )
        order, entry, n = _collect_sorted_columns(driver_stats, "entry")

    # The model predicts the unknown and end tokens in addition to the known words.
    rule = UnigramRule.of(*histogram, vocabulary.n_known_words + 2)
    n_before = np.zeros(vocabulary.first_rare, np.int64)
    n_before[entry[order == 1]] = n[order == 1]
    discounts = {
        k: estimate_discounts(np.bincount(entry[order == k], n[order == k], 4))
        for k in (2, 3)
    }
    totals = np.bincount(
        entry[order == 0], n[order == 0], 4 * vocabulary.first_rare
    ).reshape(-1, 4)
    return LanguageModel(
        vocabulary,
        rare_words,
        rule.probabilities(n_before),
        rule,
        discounts,
        totals,
        counts,
    )


def encode(texts: DataFrame, vocabulary: Broadcast, rare_words: DataFrame) -> DataFrame:
    """Encode ``doc_id`` and ``text`` as materialized slices of word ids, each with its matching ``rare_words`` entries.

    Lookups are deduplicated within each slice, so a frequently repeated word does not become a hot join key.
    """

    def look_up_rare_words() -> DataFrame:
        slices = texts.mapInArrow(
            partial(_encode_slices, vocabulary),
            from_arrow_schema(_ENCODED_SLICE_SCHEMA),
        )
        slices = materialize(
            slices.withColumn("slice", F.monotonically_increasing_id())
        )
        lookup_keys = slices.selectExpr("slice", "posexplode(wanted) AS (place, word)")
        grouped = lookup_keys.join(rare_words.hint("merge"), "word", "left").groupBy(
            "slice"
        )
        matches = grouped.agg(
            *alias_exprs(
                found="collect_list(struct(place, id, n_before)) FILTER (WHERE id IS NOT NULL)"
            )
        )
        return slices.drop("wanted").join(matches.hint("merge"), "slice", "left")

    return stored_result(texts.sparkSession, look_up_rare_words)


def iter_trigrams(
    vocabulary: Vocabulary, encoded: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each slice's trigrams (one per word and end token), ``n_before`` of rare last words, and ``doc_id``."""
    return (
        _extract_slice_trigrams(vocabulary.first_rare, row)
        for row in _iter_single_rows(encoded)
    )


def pack_by_shard(
    shards: np.ndarray, ngrams: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Pack n-grams and their values into one ``PACKED_NGRAMS_SCHEMA`` row per shard, preserving their order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    rows = [
        {
            "shard": shards[idx[0]],
            "n": len(idx),
            "planes": encode_byte_planes(
                *(column[idx] for column in (*ngrams, *values))
            ),
        }
        for idx in (order[start:stop] for start, stop in iter_runs(shards[order]))
    ]
    return pa.RecordBatch.from_pylist(rows, PACKED_NGRAMS_SCHEMA)


def _collect_sorted_columns(
    df: DataFrame, sort_keys: str | list[tuple[str, str]]
) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by(sort_keys).columns]


def _build_vocabulary(
    texts: DataFrame, broadcast_words: int, shard_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary of frequent words and a ``word`` to ``id`` lookup table for the rare words."""
    spark = texts.sparkSession
    partial_counts = texts.mapInArrow(_count_words, "word long, n long")
    counts = stored_result(
        spark, lambda: partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    word_counts = counts.where("word IS NOT NULL")
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct word counts.
    n, n_words = _collect_sorted_columns(
        word_counts.groupBy("n").count(), [("n", "descending")]
    )
    is_known = n >= MIN_WORD_COUNT
    is_rare = is_known & (np.cumsum(n_words) > broadcast_words)
    max_rare_count = n[is_rare].max(initial=MIN_WORD_COUNT - 1)
    frequent = counts.where(f"word IS NULL OR n > {max_rare_count}").toArrow()

    n_texts = sum(frequent.filter(frequent["word"].is_null())["n"].to_pylist())
    frequent = frequent.drop_null().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    n_unknown_tokens, n_rare_tokens = (
        n[mask] @ n_words[mask] for mask in (~is_known, is_rare)
    )
    offsets = lengths_to_offsets(
        np.concatenate(
            [[n_texts, 0, n_unknown_tokens], frequent["n"].to_numpy(), [n_rare_tokens]]
        )
    )
    n_shards = min(max(ceil(offsets[-1] / shard_words), MIN_SHARDS), MAX_SHARDS)
    hashes = frequent["word"].to_numpy().view(np.uint64)
    edges = offsets / (offsets[-1] + 1) * n_shards
    vocabulary = Vocabulary(
        hashes,
        int(n_words[is_known].sum()),
        max(int(n_words[~is_known].sum()), 1),
        edges,
    )

    # Interleave ids across hash buckets, which keeps them small without a global sort.
    bucket_expr = f"pmod(word, {n_shards})"
    rank_expr = f"count(*) OVER (PARTITION BY {bucket_expr} ORDER BY word) - 1"
    rare_words = word_counts.where(f"n BETWEEN {MIN_WORD_COUNT} AND {max_rare_count}")
    rare_ids = rare_words.selectExpr(
        "word",
        f"{vocabulary.first_rare} + ({rank_expr}) * {n_shards} + {bucket_expr} AS id",
    )
    return vocabulary, stored_result(spark, lambda: rare_ids)


def _merge_counts(counts: DataFrame) -> DataFrame:
    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = Counts.of(np.zeros((3, 0), np.int64))
        for batch in batches:
            for start, stop in iter_runs(
                lengths_to_offsets(batch["n"].to_numpy())[:-1] // 10**6
            ):
                total = Counts.total([total, Counts.unpack(batch[start:stop])])
        yield pack_by_shard(
            np.full(len(total.counts), key[0].as_py()), total.grams, total.counts
        )

    schema = from_arrow_schema(PACKED_NGRAMS_SCHEMA)
    grouped = counts.withColumn(
        "group", F.expr(f"spark_partition_id() DIV {_FAN_IN}")
    ).groupBy("shard", "group")
    return (
        grouped.applyInArrow(merge_group, schema)
        .groupBy("shard")
        .applyInArrow(merge_group, schema)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word counts of each slice, plus a row with a null ``word`` that holds its number of texts."""
    for batch in slice_batches(batches, "text", max_bytes=SLICE_BYTES):
        hashes, counts = np.unique(
            Words.of(batch["text"], SEPARATORS).hashes().view(np.int64),
            return_counts=True,
        )
        yield pa.record_batch({"word": hashes, "n": counts})
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(batch)]})


def _encode_slices(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", max_bytes=SLICE_BYTES):
        words = Words.of(batch["text"], SEPARATORS)
        hashes = words.hashes()
        if not len(hashes):
            continue
        ranks = (
            pc.index_in(hashes, pa.array(vocabulary.value.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        ids = ranks.astype(np.int64) + FIRST_WORD
        needs_lookup = ranks < 0
        lookup_hashes, lookup_indices = np.unique(
            hashes[needs_lookup].view(np.int64), return_inverse=True
        )
        ids[needs_lookup] = vocabulary.value.first_rare + lookup_indices
        row = (
            batch["doc_id"].to_numpy(),
            words.counts,
            len(ids),
            encode_byte_planes(ids),
            lookup_hashes,
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_ENCODED_SLICE_SCHEMA.names, row))], _ENCODED_SLICE_SCHEMA
        )


def _extract_slice_trigrams(
    first_rare: int, row: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    (local_ids,) = decode_byte_planes(row, 0)
    lookup_indices, *matches = (
        column.to_numpy() for column in row["found"].flatten().flatten()
    )
    lookup_table = np.zeros((2, max(local_ids.max() + 1, first_rare)), np.int64)
    lookup_table[0, :first_rare], lookup_table[0, first_rare:] = (
        np.arange(first_rare),
        UNKNOWN,
    )
    lookup_table[:, first_rare + lookup_indices] = matches
    global_ids, n_before = (
        lookup_table.astype(np.int32) if lookup_table.max() < 2**31 else lookup_table
    )

    doc_ids, lengths = (
        row[name].flatten().to_numpy() for name in ("doc_ids", "lengths")
    )
    doc_offsets = lengths_to_offsets(lengths + 3)
    n_trigrams = lengths + (lengths > 0)
    padded = np.full(doc_offsets[-1], START, local_ids.dtype)
    padded[ranges(doc_offsets[:-1] + 2, lengths)] = local_ids
    padded[doc_offsets[1:] - 1] = END
    trigram_starts = ranges(doc_offsets[:-1], n_trigrams)
    trigrams = np.stack([global_ids[padded[i:][trigram_starts]] for i in range(3)])
    return (
        trigrams,
        n_before[padded[2:][trigram_starts]],
        np.repeat(doc_ids, n_trigrams),
    )


def _count_trigrams(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ngrams, _, _ in iter_trigrams(vocabulary.value, batches):
        trigrams = Counts.of(ngrams)
        yield pack_by_shard(
            vocabulary.value.shards_of(trigrams.grams), trigrams.grams, trigrams.counts
        )


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _count_continuations(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each trigram shard's partial bigram continuation counts, keyed by the bigrams' shards."""
    for row in _iter_single_rows(batches):
        bigrams = Counts.unpack(row).continuations()
        yield pack_by_shard(
            vocabulary.value.shards_of(bigrams.grams, 2), bigrams.grams, bigrams.counts
        )


def _summarize_counts(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard statistics, tagged by ``order``.

    Orders 2 and 3 hold the counts of counts, order 1 the word continuation counts, and order 0 the context totals.
    """

    def make_batch(
        order: int, indices: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "order": np.full(len(indices), order),
                "entry": indices.astype(np.int64),
                "n": values,
            }
        )

    for row in _iter_single_rows(batches):
        shard_counts, order = Counts.unpack(row), row["order"][0].as_py()
        if order == 2:
            is_frequent = shard_counts.grams[1] < vocabulary.value.first_rare
            offsets = 4 * shard_counts.grams[1, is_frequent]
            counts = shard_counts.counts[is_frequent]
            totals = np.bincount(
                np.append(offsets, offsets + np.minimum(counts, 3)),
                np.append(counts, counts > 0),
            )
            yield make_batch(
                0, np.flatnonzero(totals), totals[totals > 0].astype(np.int64)
            )
            yield make_batch(1, *np.unique(shard_counts.grams[2], return_counts=True))
        yield make_batch(order, np.arange(4), shard_counts.counts_of_counts)
