"""Jobs that each compute one family of factors for all symbols and dates."""

from pyspark.sql import DataFrame, SparkSession

from factorloom import columns
from factorloom.columns import MONTH_KEY
from factorloom.operators import fundamentals, technical
from factorloom.operators.asof import as_of_join
from factorloom.operators.extracts import join_monthly_extracts
from factorloom.operators.prices import closing_bars, monthly_adjusted_close
from factorloom.operators.resample import point_in_time_values
from factorloom.operators.versions import DAY_KEY, latest_versions
from factorloom.plans.inputs import read_full_tables
from factorloom.plans.monthly import daily_to_monthly
from factorloom.sources.catalog import (
    ADJ_FACTORS,
    BALANCE_SHEETS,
    DAILY_BARS,
    DAILY_BASIC,
    FIN_INDICATORS,
    INCOME_STATEMENTS,
    VALUATION_RATIOS,
    read_table,
)


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-month forward and trailing returns and momentum from unadjusted prices."""
    return (
        _read_monthly_close(spark, data_dir)
        .transform(technical.forward_return)
        .transform(technical.trailing_return)
        .transform(technical.momentum)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the monthly close and flag whether the short average is above the long ones."""
    return technical.ma_cross_flags(
        technical.moving_averages(_read_monthly_close(spark, data_dir))
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of the monthly close over a rolling two-year window."""
    return technical.rolling_volatility(_read_monthly_close(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-month relative strength index."""
    return technical.rsi(_read_monthly_close(spark, data_dir))


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns from prices adjusted for splits and dividends."""
    bars_df, adj_factors_df = read_full_tables(
        spark, data_dir, DAILY_BARS, ADJ_FACTORS
    ).values()
    return (
        monthly_adjusted_close(bars_df, adj_factors_df)
        .transform(technical.forward_return, price="adj_close")
        .transform(technical.trailing_return, price="adj_close")
    )


def daily_technical_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and technical factors with periods measured in trading days rather than months."""
    return technical.daily_factors(
        closing_bars(read_table(spark, data_dir, DAILY_BARS))
    )


def value_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six value factors per month."""
    monthly_df = join_monthly_extracts(
        read_full_tables(spark, data_dir, DAILY_BASIC, FIN_INDICATORS)
    )
    return fundamentals.value_factors(monthly_df).select(
        *MONTH_KEY, *columns.VALUE_FACTORS
    )


def daily_value_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value factors per trading day, using the profit growth published as of that day."""
    daily_basic_df, indicators_df = read_full_tables(
        spark, data_dir, DAILY_BASIC, FIN_INDICATORS
    ).values()
    ratios_df = latest_versions(
        daily_basic_df.select(*DAY_KEY, *VALUATION_RATIOS, "seq")
    )
    growth_df = point_in_time_values(indicators_df, ["netprofit_yoy"], "ann_date").drop(
        "period_end"
    )
    factors_df = fundamentals.value_factors(
        as_of_join(ratios_df, growth_df, "trade_date", "known_on")
    )
    return factors_df.select(*DAY_KEY, "netprofit_yoy", *columns.VALUE_FACTORS)


def growth_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit growth, return on equity and return on assets per month."""
    factors_df = fundamentals.growth_factors(_read_monthly_statements(spark, data_dir))
    return factors_df.select(*MONTH_KEY, *columns.GROWTH_FACTORS)


def financial_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, liquidity and margin factors per month."""
    factors_df = fundamentals.financial_factors(
        _read_monthly_statements(spark, data_dir)
    )
    return factors_df.select(*MONTH_KEY, *columns.FINANCIAL_FACTORS)


def leverage_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two debt ratios per month."""
    monthly_df = join_monthly_extracts(
        read_full_tables(spark, data_dir, FIN_INDICATORS, BALANCE_SHEETS)
    )
    return fundamentals.leverage_factors(monthly_df).select(
        *MONTH_KEY, *columns.LEVERAGE_FACTORS
    )


def _read_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_to_monthly(spark, data_dir).select(*MONTH_KEY, "close")


def _read_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (FIN_INDICATORS, INCOME_STATEMENTS, BALANCE_SHEETS)
    return join_monthly_extracts(read_full_tables(spark, data_dir, *tables))
