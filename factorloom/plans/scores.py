"""Jobs that process the stored model scores from previous forecast runs."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.backtest.performance import performance_report
from factorloom.backtest.valuation import Backtest
from factorloom.columns import MONTH_KEY
from factorloom.operators import weights
from factorloom.operators.evaluation import (
    attach_labels,
    forecast_accuracy,
    quintile_returns,
)
from factorloom.operators.versions import latest_versions
from factorloom.plans.factors import monthly_returns
from factorloom.plans.inputs import load_backtest_market, load_signal_calendar
from factorloom.plans.panel import build_training_panel
from factorloom.session import run_concurrently
from factorloom.settings import DEFAULT_STUDY, DEFAULT_TERMS, Study, Terms
from factorloom.sources.catalog import MODEL_SCORES, read_table
from factorloom.sources.scratch import materialize
from factorloom.sources.store import Store

RUN_MONTH_KEY = ("run_id", "month_end")


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' latest scores per run, symbol and month, their mean, and the mean floored at zero."""
    return weights.ensemble_scores(read_table(spark, data_dir, MODEL_SCORES))


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only weights that sum to 1 per run and month."""
    weights_df = weights.normalize_weights(
        ensemble_scores(spark, data_dir), RUN_MONTH_KEY
    )
    return weights_df.selectExpr("run_id", *MONTH_KEY, "total AS month_total", "weight")


def _build_rebalance_weights(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    signal_calendar = load_signal_calendar(spark, data_dir, study)
    scores_df = ensemble_scores(spark, data_dir)
    weights_df = weights.build_trade_table(
        scores_df, RUN_MONTH_KEY, signal_calendar, "month_end"
    )
    return weights_df.selectExpr(
        "run_id AS portfolio_id", "trade_date", *MONTH_KEY, "weight"
    )


def build_trade_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Save a rebalance table with one portfolio per run, dated on each month's last trading day."""
    return Store(spark, out_dir).save_csv(
        _build_rebalance_weights(spark, data_dir, study), "run_trade_table"
    )


def backtest_score_runs(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Backtest every run from its scores and return the performance metrics."""
    weights_df, market = run_concurrently(
        spark,
        lambda: materialize(_build_rebalance_weights(spark, data_dir, study)),
        lambda: load_backtest_market(spark, data_dir, study),
    )
    values_df = Backtest(weights_df, market, priority="month_end").portfolio_value(
        terms
    )
    return performance_report(values_df, terms.capital)


def score_accuracy(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute forecast error and directional accuracy per run and model against the standardized returns."""
    model_keys = ("run_id", "model_name")
    scores_df = latest_versions(
        read_table(spark, data_dir, MODEL_SCORES), (*model_keys, *MONTH_KEY)
    )
    panel_df = build_training_panel(spark, data_dir, study)
    labeled_df = attach_labels(
        scores_df.filter("score IS NOT NULL"), panel_df, spread_by=model_keys
    )
    return forecast_accuracy(labeled_df, model_keys, "score")


def score_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-month return, in percent, for each quintile of each run's ensemble scores."""
    scores_df = ensemble_scores(spark, data_dir).filter("mean_score IS NOT NULL")
    labeled_df = attach_labels(
        scores_df, monthly_returns(spark, data_dir), spread_by=["run_id"]
    )
    return quintile_returns(labeled_df, RUN_MONTH_KEY, "mean_score")
