"""Read and write small metadata files on any Hadoop-compatible file system.

Not every file system can replace a file atomically, so each file is written twice, backup copy
first. If a job is interrupted at any point, one of the two is intact.
"""

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, restoring it from its backup if needed. Return None if no write ever completed."""
    content = _read(spark, path)
    if content is None:
        content = _read(spark, f"{path}.copy")
        if content is not None:
            _write(spark, path, content)
    return content


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file so that an interruption leaves either the old or the new content."""
    _write(spark, f"{path}.copy", content)
    _write(spark, path, content)


def _read(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        data = bytes(stream.readAllBytes())
    try:
        return json.loads(data)
    except json.JSONDecodeError:
        return None


def _write(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())
