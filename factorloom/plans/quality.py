"""Data quality jobs that validate the inputs and report their coverage of the study."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import fundamentals, quality
from factorloom.operators.extracts import join_monthly_extracts
from factorloom.operators.panel import select_study_rows
from factorloom.plans.inputs import read_study_period, read_full_tables
from factorloom.session import run_concurrently
from factorloom.settings import DEFAULT_STUDY, Study
from factorloom.sources.catalog import (
    DAILY_BARS,
    EXTRACTS,
    FIN_INDICATORS,
    REBALANCE_WEIGHTS,
    read_table,
)
from factorloom.sources.scratch import materialize
from factorloom.sources.store import Store


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile coverage, nulls, zeros and conflicting versions for every field of the nine extracts."""
    return quality.audit_extracts(read_full_tables(spark, data_dir, *EXTRACTS))


def validate_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save valid bars, quarantine invalid ones, and return the quarantined rows with their rejection reason."""
    store = Store(spark, out_dir)
    accepted_df, rejected_df = quality.validate_bars(
        read_table(spark, data_dir, DAILY_BARS)
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: store.save(accepted_df, "accepted_bars"),
        lambda: store.save(rejected_df, "quarantined_bars"),
    )
    return quarantined_df.select("seq", "ts_code", "trade_date", "reason")


def check_rebalance_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each rebalance that a backtest would otherwise handle silently."""
    weights_df, bars_df = read_full_tables(
        spark, data_dir, REBALANCE_WEIGHTS, DAILY_BARS
    ).values()
    return quality.check_rebalance_tables(weights_df, bars_df)


def join_coverage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the months remaining per universe symbol after the nine-table join and the warm-up filter."""
    universe_df, extracts = read_study_period(spark, data_dir, study)
    joined_df = materialize(join_monthly_extracts(extracts, only=["close"]))
    return quality.join_coverage(
        universe_df, extracts, joined_df, select_study_rows(joined_df, study)
    )


def fallback_usage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report which symbols' ratios were derived from financial statements and so are fractions, not percentages."""
    _, extracts = read_study_period(spark, data_dir, study)
    return fundamentals.fallback_usage(
        join_monthly_extracts(extracts, only=FIN_INDICATORS.fields)
    )
