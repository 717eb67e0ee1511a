"""Incrementally update backtest results from the stream of rebalance weights."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.backtest.performance import performance_report
from factorloom.backtest.valuation import Backtest
from factorloom.operators.versions import keep_earliest_versions
from factorloom.plans.inputs import load_backtest_market
from factorloom.settings import DEFAULT_STUDY, DEFAULT_TERMS, Study, Terms
from factorloom.sources.catalog import REBALANCE_WEIGHTS
from factorloom.sources.store import Store
from factorloom.streaming.arrivals import AVAILABLE_NOW, Pace, run_file_stream


def _deduplicate_weights(weights: DataFrame) -> DataFrame:
    return keep_earliest_versions(weights, ["portfolio_id", "trade_date", "ts_code"])


def stream_backtests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Rerun the backtest for the portfolios in each micro-batch, using their full rebalance history."""
    store = Store(spark, out_dir)
    weights_table = store.table("listings", ["portfolio_id"])
    results_table = store.table("backtest_results", ["portfolio_id"])
    market = load_backtest_market(spark, data_dir, study).materialized()

    def process_batch(batch_df: DataFrame) -> None:
        weights = weights_table.upsert(batch_df, _deduplicate_weights)
        portfolio_values = Backtest(weights, market).portfolio_value(terms)
        results_table.replace(performance_report(portfolio_values, terms.capital))

    run_file_stream(
        data_dir, [REBALANCE_WEIGHTS], store, "backtest_results", pace, process_batch
    )
    return results_table.read()
