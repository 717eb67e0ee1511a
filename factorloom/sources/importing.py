"""Ingest vendor and researcher CSV files into the input tables."""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.dates import COMPACT_DATE_FORMAT, format_compact_date
from factorloom.functions.expressions import with_columns
from factorloom.session import map_concurrently, settings_changed
from factorloom.sources.by_symbol import scan_symbol_csv
from factorloom.sources.catalog import Table
from factorloom.sources.csv_tables import scan_table_csv
from factorloom.sources.files import resolve_hadoop_path, read_json, write_json

_IMPORT_SETTINGS = {
    # With the default open cost of 4 MB per file, each task would read only 32 symbols and write a small file.
    "spark.sql.files.openCostInBytes": str(2**17),
    # Parsing a wide table generates a method too large for the JVM to JIT-compile, which halves throughput.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def read_vendor_download(
    spark: SparkSession,
    path: str,
    table: Table,
    fetched_at: datetime,
    first_seq: int = 0,
) -> DataFrame:
    """Read a vendor download into the table's declared schema, with ``seq`` increasing within each file.

    Per-symbol tables arrive as a directory of ``<symbol>.csv`` files, and index weights as a single CSV table.
    """
    date_columns = table.text_dates
    types = {
        **table.identifiers,
        **dict.fromkeys(date_columns, "date"),
        **dict.fromkeys(table.fields, "double"),
    }
    if types.pop("ts_code", None):
        df = scan_symbol_csv(spark, path, types, COMPACT_DATE_FORMAT, number_rows=True)
    else:
        df = with_columns(
            scan_table_csv(spark, path, types, COMPACT_DATE_FORMAT, order_as="seq"),
            seq="seq.line",
        )
    return with_columns(
        df,
        seq=f"seq + {first_seq}",
        fetched_at=f"TIMESTAMP_NTZ'{fetched_at.replace(tzinfo=None).isoformat()}'",
        **{column: format_compact_date(column) for column in date_columns},
    )


def import_downloads(
    spark: SparkSession,
    paths: Mapping[Table, str],
    data_dir: str,
    fetched_at: datetime | None = None,
) -> None:
    """Append each vendor CSV download to its table in ``data_dir``, with ``seq`` above all existing rows.

    A download is identified by ``fetched_at`` and a checksum of its file names and lines, regardless of directory.
    Without ``fetched_at``, it is identified by the checksum alone and stamped with the current time. Imports are
    idempotent: repeating one is a no-op, or completes it if it was interrupted. Only one job may import into a
    table at a time.
    """
    with settings_changed(spark, _IMPORT_SETTINGS):
        map_concurrently(
            spark,
            lambda table: _stage_and_append(
                spark, paths[table], table, data_dir, fetched_at
            ),
            paths,
        )


def _stage_and_append(
    spark: SparkSession,
    path: str,
    table: Table,
    data_dir: str,
    fetched_at: datetime | None,
) -> None:
    """Write to a hidden staging directory, record it in the journal, and only then move the files into the table."""
    folder = table.path(data_dir)
    download_id = f"{_compute_checksum(spark, path)} {fetched_at or ''}"
    journal = read_json(spark, f"{folder}/_imports.json") or {}
    is_new = (
        download_id not in journal
        if fetched_at
        else not any(imported_id.startswith(download_id) for imported_id in journal)
    )
    if is_new:
        journal[download_id] = f"_incoming-{uuid.uuid4().hex}"
        df = read_vendor_download(
            spark, path, table, fetched_at or datetime.now(), _next_seq(spark, folder)
        )
        df.write.parquet(f"{folder}/{journal[download_id]}")
        write_json(spark, f"{folder}/_imports.json", journal)

    fs, staging_glob = resolve_hadoop_path(spark, f"{folder}/_incoming-*/*.parquet")
    for file in (status.getPath() for status in fs.globStatus(staging_glob)):
        is_committed = file.getParent().getName() in journal.values()
        if is_committed and not fs.rename(
            file, resolve_hadoop_path(spark, f"{folder}/{file.getName()}")[1]
        ):
            raise OSError(f"Could not move {file} into {folder}")
    if is_new:
        fs.delete(
            resolve_hadoop_path(spark, f"{folder}/{journal[download_id]}")[1], True
        )


def _compute_checksum(spark: SparkSession, path: str) -> str:
    """Return the line count and sum of line hashes. Summing lets large files split, and duplicates do not cancel out."""
    checksum_expr = "sum(CAST(xxhash64(_metadata.file_name, value) AS DECIMAL(38, 0)))"
    return ":".join(
        map(str, spark.read.text(path).selectExpr("count(*)", checksum_expr).first())
    )


def _next_seq(spark: SparkSession, folder: str) -> int:
    """Return the next ``seq`` after all existing rows, including those staged by an interrupted import."""
    journal = read_json(spark, f"{folder}/_imports.json") or {}
    fs, _ = resolve_hadoop_path(spark, folder)
    candidate_dirs = (
        folder,
        *(f"{folder}/{staging_dir}" for staging_dir in journal.values()),
    )
    existing_dirs = [
        path
        for path in candidate_dirs
        if fs.exists(resolve_hadoop_path(spark, path)[1])
    ]
    return (
        spark.read.schema("seq BIGINT")
        .parquet(*existing_dirs)
        .selectExpr("coalesce(max(seq) + 1, 0)")
        .first()[0]
    )


def read_rebalance_csv(
    spark: SparkSession, path: str, portfolio_id: str = "portfolio"
) -> DataFrame:
    """Read ``trade_date``, ``ts_code`` and ``weight`` from a CSV file or directory as backtest input.

    The ``portfolio_id`` argument is the default where that column is missing or null. If a symbol has several rows
    on one date, the backtest uses the first, with files ordered by name.
    """
    types = {"trade_date": "date", "ts_code": "string", "weight": "double"}
    df = scan_table_csv(
        spark, path, types, optional={"portfolio_id": "string"}, order_as="seq"
    )
    if "portfolio_id" in df.columns:
        return df.fillna({"portfolio_id": portfolio_id})
    return df.withColumn("portfolio_id", F.lit(portfolio_id))
