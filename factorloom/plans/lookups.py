"""Single-symbol lookup jobs. The symbol predicate is pushed down so the Parquet scan can skip other data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.prices import PRICES, closing_bars
from factorloom.operators.rows import filter_by_key
from factorloom.operators.universe import index_members
from factorloom.operators.versions import DAY_KEY, keep_earliest_versions
from factorloom.settings import DEFAULT_STUDY, Study
from factorloom.sources.catalog import (
    DAILY_BARS,
    INDEX_WEIGHTS,
    REBALANCE_WEIGHTS,
    Table,
    read_table,
)


def _read_symbol_rows(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    symbol: str | None,
    study: Study,
    day: date | None = None,
) -> DataFrame:
    if symbol is None:
        members_df = index_members(
            read_table(spark, data_dir, INDEX_WEIGHTS, end=study.test_end),
            study.index_code,
        )
        symbol = members_df.selectExpr(
            "min_by(ts_code, struct(-unix_date(snapshot), ts_code))"
        ).first()[0]
    df = read_table(spark, data_dir, table)
    return df.limit(0) if symbol is None else filter_by_key(df, symbol, day)


def symbol_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return all daily bars for one symbol, keeping the latest version of each that has a close price.

    ``symbol`` defaults to the lowest code in the index as of ``study.test_end``. An unknown symbol returns no rows.
    """
    bars_df = closing_bars(
        _read_symbol_rows(spark, data_dir, DAILY_BARS, symbol, study)
    )
    return bars_df.selectExpr(*DAY_KEY, *PRICES, "vol AS volume")


def symbol_holdings(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    day: date | None = None,
    portfolio_id: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return a symbol's weight per portfolio and rebalance date, keeping the earliest row among duplicates.

    ``day`` and ``portfolio_id`` are optional filters. ``symbol`` has the same default as in ``symbol_history``.
    """
    weights_df = _read_symbol_rows(
        spark, data_dir, REBALANCE_WEIGHTS, symbol, study, day
    ).filter("trade_date IS NOT NULL")
    if portfolio_id is not None:
        weights_df = weights_df.filter(F.col("portfolio_id") == portfolio_id)
    keys = ["portfolio_id", "trade_date", "ts_code"]
    return keep_earliest_versions(weights_df.select(*keys, "weight", "seq"), keys).drop(
        "seq"
    )
