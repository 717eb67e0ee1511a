"""Market-wide jobs: trading calendar, suspensions, index membership and valuation."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import MONTH_KEY
from factorloom.functions.expressions import with_columns
from factorloom.operators import asof, calendar, prices, universe
from factorloom.operators.statistics import QUARTILES, monthly_quantiles_approx
from factorloom.operators.versions import DAY_KEY, latest_versions
from factorloom.plans.inputs import read_backtest_bars, load_signal_calendar
from factorloom.settings import DEFAULT_STUDY, Study
from factorloom.sources.catalog import (
    DAILY_BARS,
    DAILY_BASIC,
    INDEX_WEIGHTS,
    MODEL_SCORES,
    REBALANCE_WEIGHTS,
    VALUATION_RATIOS,
    read_table,
)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date on which at least one symbol has a close price."""
    return calendar.trading_calendar(read_table(spark, data_dir, DAILY_BARS))


def align_to_calendar(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Align each symbol's bars to the backtest calendar, forward-filling the days it did not trade."""
    bars_df = read_backtest_bars(spark, data_dir, study)
    aligned_df = prices.align_to_calendar(
        prices.closing_bars(bars_df), calendar.market_calendar(bars_df)
    )
    return aligned_df.drop("day")


def snap_to_symbol_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scored symbol's last trading day as of each month end, and the lag in days."""
    symbol_months_df = (
        read_table(spark, data_dir, MODEL_SCORES).select(*MONTH_KEY).distinct()
    )
    snapped_df = asof.snap_to_symbol_trading_day(
        symbol_months_df, read_table(spark, data_dir, DAILY_BARS)
    )
    return with_columns(snapped_df, days_back="datediff(month_end, trade_date)")


def snap_to_market_trading_day(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Snap each rebalance row to the trading day on or before its date so the backtest does not ignore it."""
    weights_df = read_table(spark, data_dir, REBALANCE_WEIGHTS)
    renamed_df = weights_df.withColumnRenamed("trade_date", "given_date")
    signal_calendar = load_signal_calendar(spark, data_dir, study)
    snapped_df = calendar.snap_to_market_trading_day(
        renamed_df, signal_calendar, "given_date"
    )
    return snapped_df.select(
        "portfolio_id", "given_date", "trade_date", "ts_code", "weight", "seq"
    )


def suspension_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a symbol did not trade, during which other tables carry a stale price."""
    return calendar.suspension_spans(read_table(spark, data_dir, DAILY_BARS))


def index_membership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each symbol belonged to each index."""
    return universe.index_membership_spans(read_table(spark, data_dir, INDEX_WEIGHTS))


def valuation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles of each valuation ratio per month."""
    ratios_df = read_table(spark, data_dir, DAILY_BASIC).select(
        *DAY_KEY, *VALUATION_RATIOS, "seq"
    )
    quantile_levels = {"p05": 0.05, **QUARTILES, "p95": 0.95}
    return monthly_quantiles_approx(
        latest_versions(ratios_df), VALUATION_RATIOS, quantile_levels
    )
