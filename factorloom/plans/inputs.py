"""Input table readers and derived datasets shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.backtest.market import Market
from factorloom.operators.calendar import Calendar, market_calendar
from factorloom.operators.extracts import (
    FACTOR_INPUTS,
    Extracts,
    build_factor_table,
    join_monthly_extracts,
)
from factorloom.operators.panel import select_study_rows
from factorloom.operators.rows import filter_date_range
from factorloom.operators.skew import KeySet
from factorloom.operators.universe import index_universe
from factorloom.session import map_concurrently, run_concurrently
from factorloom.settings import Study
from factorloom.sources.catalog import (
    DAILY_BARS,
    EXTRACTS,
    INDEX_WEIGHTS,
    Table,
    read_table,
)
from factorloom.sources.scratch import materialize


def read_full_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the given tables without filters and return the DataFrames keyed by table."""
    dfs = map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )
    return dict(zip(tables, dfs))


def read_universe(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Return every symbol that was in the study's index at any time during the study period."""
    snapshots_df = read_table(
        spark, data_dir, INDEX_WEIGHTS, study.data_start, study.data_end
    )
    return index_universe(snapshots_df, study.index_code)


def read_study_period(
    spark: SparkSession,
    data_dir: str,
    study: Study,
    tables: Sequence[Table] = EXTRACTS,
    check_all_dates: bool = False,
    universe: DataFrame | None = None,
) -> tuple[DataFrame, Extracts]:
    """Return the universe (the study's by default) and the extracts filtered to its symbols and the study period.

    Both filters are applied at the scan, so excluded rows are never shuffled. Jobs that save extracts
    pass ``check_all_dates`` to fail on any malformed date, which the scan could otherwise skip as
    outside the period.
    """

    def read_date_range(table: Table) -> DataFrame:
        if not check_all_dates:
            return read_table(spark, data_dir, table, study.data_start, study.data_end)
        df = read_table(spark, data_dir, table)
        return filter_date_range(
            df, study.data_start, study.data_end, table.date_column
        )

    def build_symbol_set() -> KeySet:
        members_df = (
            index_universe(read_date_range(INDEX_WEIGHTS), study.index_code)
            if universe is None
            else universe
        )
        return KeySet.of(members_df, "ts_code")

    symbols, dfs = run_concurrently(
        spark,
        build_symbol_set,
        lambda: map_concurrently(spark, read_date_range, tables),
    )
    return symbols.keys, filter_extracts_by_symbols(symbols, dict(zip(tables, dfs)))


def filter_extracts_by_symbols(symbols: KeySet, extracts: Extracts) -> Extracts:
    """Filter each extract to the given symbols."""
    return {table: symbols.keep(df) for table, df in extracts.items()}


def build_factors_from_extracts(
    extracts: Extracts, *passthrough_cols: str
) -> DataFrame:
    """Build the factor table directly from the extracts."""
    return build_factor_table(
        join_monthly_extracts(extracts, FACTOR_INPUTS), *passthrough_cols
    )


def build_dated_factors(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Build the factor table for the study universe, including each month's ``trade_date``."""
    _, extracts = read_study_period(spark, data_dir, study)
    return build_factors_from_extracts(extracts, "trade_date")


def materialize_study_panel(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    """Materialize the unscaled panel to avoid recomputing it in jobs that make multiple passes."""
    return materialize(
        select_study_rows(build_dated_factors(spark, data_dir, study), study)
    )


def read_backtest_bars(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the raw bars for all symbols in the backtest period."""
    return read_table(
        spark, data_dir, DAILY_BARS, study.backtest_start, study.backtest_end
    )


def load_backtest_market(spark: SparkSession, data_dir: str, study: Study) -> Market:
    """Load the trading days and prices for the backtest period."""
    return Market.from_raw_bars(read_backtest_bars(spark, data_dir, study))


def load_signal_calendar(spark: SparkSession, data_dir: str, study: Study) -> Calendar:
    """Load the calendar of valid signal dates: all trading days from the backtest start onward."""
    return market_calendar(
        read_table(spark, data_dir, DAILY_BARS, study.backtest_start)
    )
