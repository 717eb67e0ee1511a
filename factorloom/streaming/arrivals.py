"""Read input tables as Structured Streaming file sources."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.functions.expressions import with_columns
from factorloom.operators.rows import union_panels
from factorloom.sources.catalog import Table, decode
from factorloom.sources.scratch import scratch_scope
from factorloom.sources.store import Store

# Per-type sentinels that never occur in real data. Used as column defaults to detect files that lack a column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775801L",
    "date": "DATE'1601-02-03'",
    "double": "-1.6010203E-300D",
    "string": "'(this file has no such column)'",
    "timestamp_ntz": "TIMESTAMP_NTZ'1601-02-03 04:05:06'",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a file stream.

    By default, the stream processes all available files in one batch and stops; the next run resumes from the checkpoint.
    With ``poll_interval``, such as "1 minute", it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


AVAILABLE_NOW = Pace()


def run_file_stream(
    data_dir: str,
    tables: Sequence[Table],
    store: Store,
    name: str,
    trigger_config: Pace,
    batch_fn: Callable[..., object],
) -> None:
    """Call ``batch_fn`` on each micro-batch with one DataFrame per table, checkpointing in the store under ``name``.

    A file that lacks a declared column fails the stream before any of its batch is processed or committed.
    Once the file has been replaced, the next run retries that batch.
    """
    stream_df = union_panels(
        *(
            _read_table_stream(store.spark, data_dir, table, trigger_config)
            for table in tables
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(
                *(
                    _validate_and_decode(
                        batch_df.filter(f"_table = '{table.name}'"), table
                    )
                    for table in tables
                )
            )

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.path(f"progress/{name}")
    )
    trigger_kwargs = (
        {"processingTime": trigger_config.poll_interval}
        if trigger_config.poll_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger_kwargs).start()
    query.awaitTermination()
    if not any(progress.numInputRows for progress in query.recentProgress):
        # An empty batch creates the output table if no file has ever arrived. Otherwise it changes no rows.
        process_batch(store.spark.createDataFrame([], stream_df.schema), -1)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, trigger_config: Pace
) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in table.types.items())
    )
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[table.types[field.name]]
        }
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob pattern so the path can be either a single file or a directory.
    df = reader.parquet(table.path(data_dir).removesuffix("parquet") + "{parquet}")
    missing_column_exprs = ", ".join(
        f"IF({name} = {_MISSING_COLUMN_SENTINELS[dtype]}, '{name}', NULL)"
        for name, dtype in table.types.items()
    )
    error_message_expr = f"_metadata.file_path || ' lacks required columns: ' || nullif(concat_ws(', ', {missing_column_exprs}), '')"
    # Wrap each column in a no-op coalesce to strip its default-value metadata.
    column_exprs = (f"coalesce({name}) AS {name}" for name in table.types)
    return df.selectExpr(
        *column_exprs, f"'{table.name}' AS _table", f"{error_message_expr} AS _fault"
    )


def _validate_and_decode(df: DataFrame, table: Table) -> DataFrame:
    """Check that the batch's source files have all declared columns, then add not-null checks and decode it."""
    if error_message := df.selectExpr("min(_fault)").first()[0]:
        raise ValueError(error_message)
    not_null_checks = {
        column: f"coalesce({column}, raise_error('A {table.name} row has no {column}'))"
        for column in (
            "ts_code",
            "seq",
            table.date_column if table.from_vendor else "portfolio_id",
        )
    }
    return decode(with_columns(df.select(*table.types), **not_null_checks), table).drop(
        "fetched_at"
    )
