"""Build packed training sequences from raw documents: quality filtering, exact and near dedup, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.corpus import read_corpus, stored_result
from factorloom.llm.exact_dedup import drop_exact_duplicates
from factorloom.llm.mixing import mix_documents
from factorloom.llm.near_dedup import drop_near_duplicates
from factorloom.llm.packing import pack_documents
from factorloom.llm.quality_rules import clean_documents
from factorloom.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed.

    Null and empty texts are dropped, and long texts are evaluated in full. Duplicate rows are all kept or all
    dropped. Nulls in other columns and extra columns pass through. Empty input produces empty output.
    """
    return clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ``doc_id``.

    Null and empty texts compare equal, and long texts are compared in full. Ties on ``doc_id`` are broken
    deterministically, and rows with a null ``doc_id`` are dropped. Other nulls and extra columns pass through.
    Empty input produces empty output.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster of near duplicates.

    Null, empty and blank texts form one cluster, and long texts are compared in full. Ties on ``doc_id`` are broken
    deterministically, and rows with a null ``doc_id`` are dropped. Other nulls and extra columns pass through.
    Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each source's target, emitting each document zero to three times.

    Null and empty texts have size 0, long texts are never truncated, and null is treated as a separate source. Rows
    with the same ``doc_id``, including null, are all counted and share one random draw. Extra columns pass through.
    Empty input produces empty output.
    """
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and their copies into 1024-token sequences, returning the segments with ids and checksums.

    A null or empty text becomes a single end token, and a long text spans multiple sequences. Duplicate rows are
    all packed. Rows with a null ``doc_id`` are dropped, and extra columns are ignored. Empty input produces empty
    output.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""

    def apply_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir)
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return stored_result(spark, apply_stages)
