"""Score documents by perplexity under a model trained on trusted text, and flag them by per-language quantile."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.llm.arrays import splitmix64, find_run_starts
from factorloom.llm.corpus import (
    sanitize_utf8,
    null_safe_key,
    select_with_doc_id,
    broadcast_with_code,
    stored_result,
)
from factorloom.llm.kneser_ney import (
    Counts,
    decode_byte_planes,
    interpolate_from_totals,
    ngram_sort_keys,
    trailing_bigrams,
)
from factorloom.llm.language_model import (
    PACKED_NGRAMS_SCHEMA,
    UNKNOWN,
    LanguageModel,
    encode,
    pack_by_shard,
    train_language_model,
    iter_trigrams,
)
from factorloom.operators.skew import look_up, with_running_totals
from factorloom.sources.scratch import materialize

# Surprisal is summed in fixed point with this resolution, so totals do not depend on summation order.
RESOLUTION = 2.0**-24

WORDS_PER_TASK = 10**6


def score_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    task_words: int = WORDS_PER_TASK,
    n_passes: int = 3,
) -> DataFrame:
    """Return ``n_tokens`` (words plus the end token) and ``perplexity`` for each ``doc_id`` that has words.

    Each trigram is shuffled to its shard and joined with that shard's counts. If its middle word spans several
    shards, its bigram count is first looked up in another shard. A shard with more than ``task_words`` lookups is
    replicated across as many tasks as needed. Documents are processed in ``n_passes`` sequential passes, so only
    one pass's shuffle data is on disk at a time. Neither setting affects the result.
    Rows with the same ``doc_id`` are scored as one document, and rows with a null ``doc_id`` are dropped.
    """
    texts = select_with_doc_id(docs, sanitize_utf8())
    return stored_result(
        docs.sparkSession,
        lambda: _aggregate_perplexity(
            _compute_surprisals(texts, model, task_words, n_passes)
        ),
    )


def score_cross_fitted_perplexity(
    docs: DataFrame, trusted_docs: DataFrame, n_passes: int = 2
) -> DataFrame:
    """Score perplexity like ``score_perplexity``, for documents that may also appear in ``trusted_docs``.

    A model assigns far higher probability to its own training texts. To avoid this leakage, both tables are split
    into two folds by text hash, and each fold is scored by a model trained on the other fold's trusted documents.
    Exact duplicates always fall in the same fold.
    """
    spark = docs.sparkSession
    texts = select_with_doc_id(docs, sanitize_utf8())
    fold_col = F.pmod(F.xxhash64(sanitize_utf8()), 2)

    def score_fold(fold: int) -> DataFrame:
        model = train_language_model(trusted_docs.where(fold_col != fold))
        return _compute_surprisals(
            texts.where(fold_col == fold), model, WORDS_PER_TASK, n_passes
        )

    def score_all_folds() -> DataFrame:
        return _aggregate_perplexity(
            DataFrame.union(
                *(stored_result(spark, partial(score_fold, fold)) for fold in (0, 1))
            )
        )

    return stored_result(spark, score_all_folds)


def flag_by_perplexity(
    docs: DataFrame, scores: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` for each input row.

    The threshold is the exact per-language quantile: the lowest perplexity with at least ``quantile`` of the scored
    rows at or below it. Rows at or below the threshold are kept, including ties. Null ``lang`` values form their own
    group. A text with no words has null perplexity and is not kept. Rows with a null ``doc_id`` are dropped, and
    empty input gives empty output.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must lie above 0 and up to 1")

    def compute_flags() -> DataFrame:
        doc_languages = select_with_doc_id(
            docs, "lang", null_safe_key(F.col("lang")).alias("language")
        )
        scored_docs = materialize(doc_languages.join(scores, "doc_id", "left"))
        value_counts = (
            scored_docs.where("perplexity IS NOT NULL")
            .groupBy("language", "perplexity")
            .agg(*alias_exprs(n="count(*)"))
        )
        cumulative_counts = with_running_totals(
            value_counts, ["language"], ["perplexity"], ["n"]
        )
        quantile_rows = cumulative_counts.where(
            f"ceil({quantile}BD * n_total) BETWEEN n_before + 1 AND n_before + n"
        )
        thresholds = quantile_rows.selectExpr("language", "perplexity AS threshold")
        return look_up(
            scored_docs, thresholds, ["language"], "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "lang",
            "coalesce(n_tokens, 0) AS n_tokens",
            "perplexity",
            "threshold",
            "coalesce(perplexity <= threshold, false) AS kept",
        )

    return stored_result(docs.sparkSession, compute_flags)


def _aggregate_perplexity(surprisals: DataFrame) -> DataFrame:
    agg_exprs = alias_exprs(
        n_tokens="sum(n)", perplexity=f"exp(sum(surprisal) * {RESOLUTION}D / sum(n))"
    )
    return surprisals.groupBy("doc_id").agg(*agg_exprs)


def _compute_surprisals(
    texts: DataFrame, model: LanguageModel, task_words: int, n_passes: int
) -> DataFrame:
    """Return the token count ``n`` and total ``surprisal`` per ``doc_id``, materializing each pass separately."""
    spark = texts.sparkSession
    request_schema = from_arrow_schema(PACKED_NGRAMS_SCHEMA).add("draw", "long")
    vocabulary = broadcast_with_code(spark, model.vocabulary)
    model_broadcast = broadcast_with_code(
        spark, replace(model, rare_words=None, counts=None)
    )

    def score_pass(pass_texts: DataFrame) -> DataFrame:
        encoded = encode(pass_texts, vocabulary, model.rare_words)
        request_counts = encoded.mapInArrow(
            partial(_count_shard_requests, vocabulary), "order long, shard long, n long"
        )
        # Small enough to broadcast: there is one row per shard and order, and the number of shards is bounded.
        task_counts = materialize(
            request_counts.groupBy("order", "shard").agg(
                *alias_exprs(n_tasks=f"ceil(sum(n) / {task_words})")
            )
        )

        def cogroup_with_counts(requests: DataFrame, order: int) -> PandasCogroupedOps:
            tasks_per_shard = F.broadcast(
                task_counts.where(F.col("order") == order).drop("order")
            )
            salted_requests = requests.join(tasks_per_shard, "shard").selectExpr(
                "shard", "pmod(draw, n_tasks) AS task", "n", "planes"
            )
            counts = model.counts.where(F.col("order") <= order).join(
                tasks_per_shard, "shard"
            )
            replicated_counts = with_columns(
                counts, task="explode(sequence(0, n_tasks - 1))"
            )
            return salted_requests.groupBy("shard", "task").cogroup(
                replicated_counts.groupBy("shard", "task")
            )

        trigram_requests, bigram_requests = (
            encoded.mapInArrow(
                partial(_build_lookup_requests, vocabulary, order), request_schema
            )
            for order in (3, 2)
        )
        enriched_requests = cogroup_with_counts(bigram_requests, 2).applyInArrow(
            lambda left, right: _attach_bigram_counts(vocabulary, left, right),
            request_schema,
        )
        cogrouped = cogroup_with_counts(trigram_requests.union(enriched_requests), 3)
        partial_sums = cogrouped.applyInArrow(
            lambda left, right: _score_shard(model_broadcast.value, left, right),
            "doc_id long, n long, surprisal long",
        )
        return partial_sums.groupBy("doc_id").agg(
            *alias_exprs(n="sum(n)", surprisal="sum(surprisal)")
        )

    texts_by_pass = (
        texts.where(F.pmod(F.xxhash64("doc_id"), n_passes) == i)
        for i in range(n_passes)
    )
    return reduce(
        DataFrame.union,
        [
            stored_result(spark, partial(score_pass, pass_texts))
            for pass_texts in texts_by_pass
        ],
    )


def _count_shard_requests(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for trigrams, _, _ in iter_trigrams(vocabulary.value, batches):
        for order, requests in (
            (3, trigrams),
            (2, trigrams[:, vocabulary.value.is_spread(trigrams[1])]),
        ):
            request_counts = np.bincount(vocabulary.value.shards_of(requests, order))
            shards = np.flatnonzero(request_counts)
            yield pa.record_batch(
                {
                    "order": np.full(len(shards), order),
                    "shard": shards,
                    "n": request_counts[shards],
                }
            )


def _build_lookup_requests(
    vocabulary: Broadcast, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the trigrams first routed to a shard of ``order``, with ``n_before``, ``doc_id`` and a zero bigram count."""
    for trigrams, n_before, doc_ids in iter_trigrams(vocabulary.value, batches):
        indices = np.flatnonzero(
            vocabulary.value.is_spread(trigrams[1]) == (order == 2)
        )
        ngrams = trigrams.take(indices, axis=1)
        values = (n_before[indices], doc_ids[indices], np.zeros(len(indices), np.int8))
        yield _add_salt(
            pack_by_shard(vocabulary.value.shards_of(ngrams, order), ngrams, *values),
            doc_ids[:1],
        )


def _attach_bigram_counts(
    vocabulary: Broadcast, requests: pa.Table, bigrams: pa.Table
) -> pa.Table:
    """Look up each trigram's bigram count and re-key the request by its trigram shard."""
    trigrams = decode_byte_planes(requests, 0, 1, 2)
    values = decode_byte_planes(requests, 3, 4)
    bigram_counts = Counts.unpack(bigrams).look_up(trailing_bigrams(trigrams))
    batch = pack_by_shard(
        vocabulary.value.shards_of(trigrams), trigrams, *values, bigram_counts
    )
    return pa.table(_add_salt(batch, values[1]))


def _add_salt(batch: pa.RecordBatch, doc_ids: np.ndarray) -> pa.RecordBatch:
    """Append the salt that selects one of a shard's tasks. It is independent of row order, so retries reproduce it."""
    return batch.append_column(
        "draw",
        pa.array(
            splitmix64(doc_ids).sum(keepdims=True).view(np.int64).repeat(len(batch))
        ),
    )


def _score_shard(
    model: LanguageModel, requests: pa.Table, counts: pa.Table
) -> pa.Table:
    """Return each document's trigram count and summed negative log probability within one shard."""
    trigrams = decode_byte_planes(requests, 0, 1, 2)
    unique_indices, inverse_indices = np.unique(
        ngram_sort_keys(trigrams), return_index=True, return_inverse=True
    )[1:]
    trigrams = trigrams.take(unique_indices, axis=1)
    _, middle_words, last_words = trigrams

    def interpolate(
        order: int, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        ngram_counts = Counts.unpack(counts.filter(pc.field("order") == order))
        return ngram_counts.interpolate(
            ngrams, lower_order_probs, model.discounts[order]
        )

    unigram_probs = model.unigrams.take(last_words, mode="clip")
    is_rare = last_words >= len(model.unigrams)
    unigram_probs[is_rare] = model.unigram_rule.probabilities(
        decode_byte_planes(requests, 3)[0, unique_indices[is_rare]]
    )
    bigram_probs = interpolate(2, trailing_bigrams(trigrams), unigram_probs)
    is_spread = model.vocabulary.is_spread(middle_words)
    bigram_counts = decode_byte_planes(requests, 5)[0, unique_indices[is_spread]]
    bigram_probs[is_spread] = interpolate_from_totals(
        bigram_counts,
        model.context_totals[middle_words[is_spread]],
        unigram_probs[is_spread],
        model.discounts[2],
    )
    trigram_probs = interpolate(3, trigrams, bigram_probs)
    trigram_probs[last_words == UNKNOWN] /= model.vocabulary.n_unknown_words

    doc_ids = decode_byte_planes(requests, 4)[0].astype(np.int64)
    surprisal = np.rint(-np.log(trigram_probs) / RESOLUTION).astype(np.int64)
    doc_starts = find_run_starts(doc_ids)
    surprisal_sums = np.add.reduceat(surprisal[inverse_indices], doc_starts)
    return pa.table(
        {
            "doc_id": doc_ids[doc_starts],
            "n": np.diff(doc_starts, append=len(inverse_indices)),
            "surprisal": surprisal_sums,
        }
    )
