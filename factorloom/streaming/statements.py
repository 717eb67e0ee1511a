"""Streaming job that merges income statements and balance sheets into a table of current figures."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.aggregates import (
    field_version_exprs,
    last_non_null_with_versions,
)
from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.operators.rows import union_panels
from factorloom.sources.catalog import BALANCE_SHEETS, INCOME_STATEMENTS
from factorloom.sources.store import Store
from factorloom.streaming.arrivals import AVAILABLE_NOW, Pace, run_file_stream

PERIOD_KEY = ("ts_code", "end_date")
FIELDS = (*INCOME_STATEMENTS.fields, *BALANCE_SHEETS.fields)


def _merge_periods(versions: DataFrame) -> DataFrame:
    """Aggregate the union of both tables by period. This avoids an outer join, which would need a watermark."""
    return versions.groupBy(*PERIOD_KEY).agg(
        *alias_exprs(
            last_ann_date="max(last_ann_date)",
            has_income="bool_or(has_income)",
            has_balance="bool_or(has_balance)",
            **last_non_null_with_versions(FIELDS),
        )
    )


def stream_statement_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each company's latest figures per period. Nulls in a restatement do not overwrite earlier values.

    The table stores each value's version, so the stream is stateless.
    """
    store = Store(spark, out_dir)
    table = store.table("current_statements", PERIOD_KEY)
    version_exprs = field_version_exprs(FIELDS, "seq")

    def upsert_batch(income_df: DataFrame, balance_df: DataFrame) -> None:
        combined_df = union_panels(
            with_columns(income_df, has_income="true"),
            with_columns(balance_df, has_income="false"),
        )
        updates_df = with_columns(
            combined_df,
            last_ann_date="ann_date",
            has_balance="NOT has_income",
            **version_exprs,
        )
        table.upsert(updates_df.drop("ann_date", "seq"), _merge_periods)

    run_file_stream(
        data_dir,
        [INCOME_STATEMENTS, BALANCE_SHEETS],
        store,
        "current_statements",
        pace,
        upsert_batch,
    )
    return table.read().drop(*version_exprs)
