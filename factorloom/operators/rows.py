"""Filters, slices and unions shared by all stages."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import COMPACT_DATE_FORMAT, date_literal, parse_date
from factorloom.functions.expressions import with_columns


def parse_dates(
    df: DataFrame, *columns: str, pattern: str = COMPACT_DATE_FORMAT
) -> DataFrame:
    """Parse string or integer columns as dates, failing on malformed values."""
    return with_columns(
        df, **{column: parse_date(column, pattern) for column in columns}
    )


def filter_date_range(
    df: DataFrame, start: date | None, end: date | None, column: str = "trade_date"
) -> DataFrame:
    """Keep rows dated from ``start`` to ``end``, inclusive. None leaves that side unbounded."""
    if start:
        df = df.filter(f"{column} >= {date_literal(start)}")
    if end:
        df = df.filter(f"{column} <= {date_literal(end)}")
    return df


def split_by_fetch_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split vendor rows into those fetched before ``cutoff`` and those fetched on or after it."""
    cutoff_literal = date_literal(cutoff)
    return df.filter(f"fetched_at < {cutoff_literal}"), df.filter(
        f"fetched_at >= {cutoff_literal}"
    )


def drop_missing_close(df: DataFrame) -> DataFrame:
    """Drop rows with a null close."""
    return df.filter("close IS NOT NULL")


def filter_by_key(
    df: DataFrame,
    symbol: str | None = None,
    day: date | None = None,
    column: str = "trade_date",
) -> DataFrame:
    """Filter rows by symbol, by date, or by both."""
    if symbol is not None:
        df = df.filter(F.col("ts_code") == symbol)
    return filter_date_range(df, day, day, column)


def sort_by_date(df: DataFrame, column: str = "trade_date") -> DataFrame:
    """Sort rows for export, by date and then symbol."""
    return df.orderBy(column, "ts_code")


def union_panels(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
