"""Report queries that each run one operator, with production settings, on a full table in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.corpus import read_corpus
from factorloom.llm.decontamination import BenchmarkIndex, find_contamination
from factorloom.llm.exact_dedup import find_exact_duplicates
from factorloom.llm.html_extraction import extract_main_text
from factorloom.llm.merkle import audit_texts
from factorloom.llm.mixing import plan_sampling
from factorloom.llm.near_dedup import find_near_duplicate_clusters
from factorloom.llm.packing import pack_documents
from factorloom.llm.perplexity import score_cross_fitted_perplexity, flag_by_perplexity
from factorloom.llm.quality_rules import (
    LINE_RESULT_COLUMNS,
    METRIC_COLUMNS,
    evaluate_documents,
)
from factorloom.llm.substring_dedup import remove_duplicate_substrings
from factorloom.llm.toxicity import fit_toxicity, score_toxicity
from factorloom.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from factorloom.operators.skew import KeySet

# Selects the 20% of documents whose labels are held out of training to evaluate the toxicity model.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 = 0"

# DuckDB SQL equivalent of ``benchmark_overlap``, run against views of the benchmark and documents tables.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
    )
), places AS (
    SELECT is_item, id, row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS gram
    FROM places
), hits AS (
    SELECT doc.row, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + len(item.gram))) AS place
    FROM ahead doc JOIN ahead item ON doc.word = item.word AND doc.gram[:len(item.gram)] = item.gram
    WHERE item.is_item AND NOT doc.is_item AND len(item.gram) = least(item.n_words, 10)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
GROUP BY row, id, len(words)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, labels.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    )
    return scored_df.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on other high-quality documents, and its keep flag."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    reference_df = KeySet.of(labels.filter("quality = 1"), "doc_id").keep(
        docs.select("doc_id", "text")
    )
    return flag_by_perplexity(docs, score_cross_fitted_perplexity(docs, reference_df))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, failed line count per rule and keep flag."""
    evaluated_df = evaluate_documents(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return evaluated_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *LINE_RESULT_COLUMNS
    ).drop("clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and its sampled word count."""
    plan_df = plan_sampling(read_corpus(spark, data_dir))
    return plan_df.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "row.source",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained (largest) ``doc_id`` and the size of each document's exact-duplicate group."""
    duplicates_df = find_exact_duplicates(read_corpus(spark, data_dir), keep="largest")
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed segment's offsets in its document and sequence, and a checksum of its token IDs."""
    segments_df = pack_documents(read_corpus(spark, data_dir))
    return segments_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest ``doc_id`` in each document's near-duplicate cluster, and whether it is that document."""
    return find_near_duplicate_clusters(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages", "page_id"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts removed by substring deduplication, and a hash of the remainder."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a summary of the matching items."""
    index = BenchmarkIndex.of(read_corpus(spark, data_dir, "benchmark", "item_id"))
    return find_contamination(read_corpus(spark, data_dir), index).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened value for each valid vector and leading component, with fit diagnostics."""
    embeddings = read_corpus(spark, data_dir, "embeddings", "vec_id")
    model = fit_whitening(embeddings, grid=QuantizationGrid(scale=64, offset=1_000_000))
    whitened_df = whiten(embeddings, model)
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
    )


def manifest_audit(docs: DataFrame) -> DataFrame:
    """Return each document's manifest digests and whether its ``received_text`` passes Merkle proof verification."""
    siblings_expr = "concat_ws('', transform(proof, step -> step.left || step.right))"
    return audit_texts(docs, "received_text").selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )
