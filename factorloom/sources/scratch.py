"""Materialize intermediate tables in shared storage, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.files import resolve_hadoop_path

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.

    In local mode, fall back to a temporary directory if neither is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir()


@cache
def _local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="factorloom-")).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/factorloom-{label}-{uuid.uuid4().hex}"


def create_app_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root that is deleted when the application exits."""
    fs, hadoop_path = resolve_hadoop_path(spark, new_scratch_path(spark, label))
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for plans that reuse it or need a stable snapshot.

    A Parquet table survives executor loss, supports column pruning and gives the optimizer
    accurate size statistics. It is deleted when the enclosing ``scratch_scope`` exits, or
    otherwise when the application exits.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _write_to_scratch(rows.sparkSession, rows.write.parquet)
    )


def materialize_objects(spark: SparkSession, rdd: RDD) -> RDD:
    """Like ``materialize``, for an RDD of Python objects. Downstream jobs avoid shipping a query plan with every task."""
    return spark.sparkContext.pickleFile(
        _write_to_scratch(spark, lambda path: rdd.saveAsPickleFile(path, batchSize=1)),
        1,
    )


def _write_to_scratch(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    scope_dir = _current_scope.get()
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "scratch")
    )
    write_fn(path)
    if not scope_dir:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so loops and streams do not accumulate scratch data.

    DataFrames that read those tables must not be used after the block.
    """
    scope_dir = new_scratch_path(spark, "scratch")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)
