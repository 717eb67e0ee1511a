"""Corpus table reader and shared helpers for document operators."""

import pickle
import string
from collections.abc import Callable
from contextvars import copy_context

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.session import settings_changed
from factorloom.sources.files import resolve_hadoop_path
from factorloom.sources.scratch import materialize, scratch_scope

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A Parquet file up to this size usually has a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a corpus table. If it is a single small file, repartition it by ``key`` to use all cores."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, key)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``. Splitting on one character is several times faster than extracting them."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sanitize_utf8(column: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def null_safe_key(column: Column) -> Column:
    """Encode a column as a non-null join key that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), column.cast("string")), F.lit("1"))


def select_with_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long along with ``columns``, dropping rows with a null ``doc_id``."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), *columns
    )


def select_documents_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` in ``doc_ids``, choosing the row whose text sorts first.

    Remaining ties are broken by a hash of all columns, so the result is deterministic.
    """
    matched = docs.select("doc_id", F.struct("*").alias("row")).join(
        doc_ids.select("doc_id"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            "row.text", F.expr("xxhash64(string(row))")
        )
    )
    return matched.withColumn("place", row_number).filter("place = 1").select("row.*")


def stored_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and clean up its intermediate data.

    Intermediate tables are deleted at the end. Shuffle files are deleted as soon as the table that consumes them is
    written, rather than at the application's next garbage collection.
    """
    outer_context = copy_context()
    with settings_changed(spark, {_SHUFFLE_CLEANUP_CONF: "true"}), scratch_scope(spark):
        return outer_context.run(materialize, build())


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size using cloudpickle, to include class definitions that executors may lack."""

    class CloudPickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudPickleWrapper())
