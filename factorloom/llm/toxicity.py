"""Toxicity scoring with a recurrent network that is trained on a bounded sample and scores each text in full."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.llm.arrays import slice_batches
from factorloom.llm.corpus import sanitize_utf8, broadcast_with_code
from factorloom.llm.probminhash import Shingles, compute_signatures
from factorloom.llm.text_classifier import NetworkConfig, TextClassifier

THRESHOLD = 0.5

# LSH bands and signature slots per band. Sampled texts that match in any band are treated as duplicates.
_DEDUP_LSH_BANDS = (8, 4)


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: the maximum number of toxic and non-toxic texts, and the maximum bytes per class."""

    max_toxic: int = 1_000
    max_harmless: int = 6_000
    max_bytes: int = 32 * 2**20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: NetworkConfig = NetworkConfig(),
) -> TextClassifier:
    """Train a classifier on the documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    Each class is sampled by a hash of ``doc_id``, up to ``limits``. Exact and near duplicates are removed, so that
    the model does not learn a large duplicate cluster's vocabulary as toxic. Null labels, texts without words and
    labels without a matching document are ignored. If there are no toxic examples, every text scores near 0.
    """
    toxic_texts = _sample_texts(
        docs, labels.filter("toxic = 1"), limits.max_toxic, limits.max_bytes
    )
    non_toxic_texts = _sample_texts(
        docs, labels.filter("toxic = 0"), limits.max_harmless, limits.max_bytes
    )
    return TextClassifier.fit(toxic_texts, non_toxic_texts, config)


def score_toxicity(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, from the most toxic window) and ``predicted`` for each input row.

    The text is the only model input, and all its windows are scored regardless of length. Null and empty texts
    score 0, and duplicate rows are each scored. Other columns are ignored, and an empty input gives an empty result.
    The classifier is broadcast; its configuration limits its size to 5 MB.
    """
    texts = docs.select("doc_id", sanitize_utf8())
    broadcast_classifier = broadcast_with_code(docs.sparkSession, classifier)
    scored = texts.mapInArrow(
        partial(_score_batches, broadcast_classifier),
        StructType(texts.schema.fields[:1]).add("score", "double"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Array:
    sort_key = F.xxhash64("doc_id")
    sampled_ids = labels.select("doc_id").distinct().orderBy(sort_key).limit(max_rows)
    texts = (
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy(sort_key))
    eligible_texts = texts.filter(F.octet_length("text") <= max_bytes).filter(
        F.col("text").rlike(r"(?U)\w")
    )
    sample = (
        eligible_texts.withColumn("n_bytes", cumulative_bytes)
        .filter(F.col("n_bytes") <= max_bytes)
        .select(sanitize_utf8())
    )
    return _deduplicate_sample(sample.toArrow())


def _deduplicate_sample(sample: pa.Table) -> pa.Array:
    seen_hashes, is_new = set(), []
    for batch in slice_batches(sample.to_batches(), "text", max_bytes=2**18):
        signatures = compute_signatures(
            Shingles.of(batch["text"], n_words=5), np.prod(_DEDUP_LSH_BANDS)
        )
        for band_hashes in (
            signatures.reshape(-1, *_DEDUP_LSH_BANDS).sum(axis=2).tolist()
        ):
            is_new.append(seen_hashes.isdisjoint(band_hashes))
            seen_hashes.update(band_hashes)
    return sample["text"].filter(pa.array(is_new, pa.bool_())).combine_chunks()


def _score_batches(
    classifier: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": classifier.value.scores(batch["text"])}
        )
