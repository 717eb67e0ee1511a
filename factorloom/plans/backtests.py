"""Jobs that backtest researcher-supplied rebalance tables and benchmark indexes."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.backtest import performance, risk, schedule, trades
from factorloom.backtest.exposures import compute_factor_exposures
from factorloom.backtest.market import Market
from factorloom.backtest.valuation import Backtest
from factorloom.functions.expressions import array_of
from factorloom.functions.numbers import double
from factorloom.operators.calendar import market_calendar
from factorloom.operators.prices import PRICE_FEED_TYPES
from factorloom.operators.rows import filter_date_range
from factorloom.operators.weights import index_rebalance_table
from factorloom.plans.inputs import read_backtest_bars, load_backtest_market
from factorloom.plans.panel import monthly_zscores
from factorloom.session import run_concurrently
from factorloom.settings import DEFAULT_STUDY, DEFAULT_TERMS, Study, Terms
from factorloom.sources.catalog import (
    DAILY_BARS,
    INDEX_WEIGHTS,
    PRICE_LIMITS,
    REBALANCE_WEIGHTS,
    read_table,
)
from factorloom.sources.csv_tables import scan_table_csv
from factorloom.sources.importing import read_rebalance_csv
from factorloom.sources.scratch import materialize
from factorloom.sources.store import Store

REPORT_TABLE = "backtest/report"

SWEEP_COMMISSIONS = (0.0, 0.0003, 0.001)
SWEEP_EXPOSURES = (0.8, 0.95)


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REBALANCE_WEIGHTS)


def _build_backtest(spark: SparkSession, data_dir: str, study: Study) -> Backtest:
    return Backtest(
        _weights(spark, data_dir), load_backtest_market(spark, data_dir, study)
    )


def rebalance_schedule(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each portfolio's signal dates and the trading days on which they take effect."""
    calendar = market_calendar(read_backtest_bars(spark, data_dir, study))
    return schedule.build_rebalance_schedule(_weights(spark, data_dir), calendar)


def target_positions(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute the entry price and target portfolio weight of each symbol in a rebalance."""
    market = load_backtest_market(spark, data_dir, study)
    return schedule.compute_target_positions(
        _weights(spark, data_dir), market, terms.exposure
    )


def portfolio_factor_exposures(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's weighted exposure to each model feature at every rebalance."""
    targets_df, zscores_df = run_concurrently(
        spark,
        lambda: materialize(target_positions(spark, data_dir, study, terms)),
        lambda: monthly_zscores(spark, data_dir, study),
    )
    return compute_factor_exposures(targets_df, zscores_df)


def rebalance_risk(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute volatility, value at risk and expected shortfall per rebalance from the past year's daily returns."""
    bars_df = read_table(spark, data_dir, DAILY_BARS, end=study.backtest_end)
    targets_df = target_positions(spark, data_dir, study, terms)
    return risk.compute_risk_metrics(
        risk.compute_scenario_returns(targets_df, bars_df, study.backtest_start)
    )


def rebalance_exits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the symbols that each rebalance drops relative to the previous one."""
    calendar = market_calendar(read_backtest_bars(spark, data_dir, study))
    return schedule.find_rebalance_exits(_weights(spark, data_dir), calendar)


def holdings_on_date(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_STUDY.test_end
) -> DataFrame:
    """Return each portfolio's symbols and weights as of the given date."""
    return schedule.get_holdings_on_date(_weights(spark, data_dir), day)


def portfolio_value(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's daily closing value, net of commission and slippage."""
    return _build_backtest(spark, data_dir, study).portfolio_value(terms)


def rebalance_trades(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return every buy and sell with its price, size and transaction costs."""
    return _build_backtest(spark, data_dir, study).rebalance_trades(terms)


def position_history(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the units of each symbol held by each portfolio between consecutive rebalances."""
    return _build_backtest(spark, data_dir, study).position_history(terms)


def profit_by_symbol(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute profit and transaction costs per portfolio and symbol."""
    return _build_backtest(spark, data_dir, study).profit_by_symbol(terms)


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's daily returns and cumulative growth."""
    values_df = portfolio_value(spark, data_dir, study, terms)
    return performance.daily_returns(values_df, terms.capital).drop("value")


def annual_returns(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's return per calendar year."""
    return performance.annual_returns(
        portfolio_value(spark, data_dir, study, terms), terms.capital
    )


def drawdown(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's drawdown depth and duration."""
    return performance.drawdown(portfolio_value(spark, data_dir, study, terms))


def drawdown_episodes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Find every period during which a portfolio was below its previous peak."""
    return performance.drawdown_episodes(portfolio_value(spark, data_dir, study, terms))


def return_summary(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's total, average and annualized return."""
    return performance.return_summary(
        portfolio_value(spark, data_dir, study, terms), terms.capital
    )


def sharpe_ratios(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's Sharpe ratios from daily and from annual returns."""
    return performance.sharpe_ratios(
        portfolio_value(spark, data_dir, study, terms), terms.capital
    )


def turnover_and_costs(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Summarize turnover and transaction costs per portfolio and year."""
    return trades.summarize_turnover_and_costs(
        rebalance_trades(spark, data_dir, study, terms)
    )


def untradable_trades(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Find backtest trades in symbols that were suspended or opened at their price limit."""
    limits_df = read_table(
        spark, data_dir, PRICE_LIMITS, study.backtest_start, study.backtest_end
    )
    bars_df = read_backtest_bars(spark, data_dir, study)
    return trades.find_untradable_trades(
        materialize(rebalance_trades(spark, data_dir, study, terms)), bars_df, limits_df
    )


def save_backtest(store: Store, backtest: Backtest, terms: Terms) -> DataFrame:
    """Save a backtest's daily values, trades, annual returns and report, and return the report."""

    def save_values_and_metrics() -> DataFrame:
        daily_returns_df = performance.daily_returns(
            backtest.portfolio_value(terms), terms.capital
        )
        values_df = store.save(daily_returns_df, "backtest/daily_values").select(
            "portfolio_id", "trade_date", "value"
        )
        annual_returns_df = performance.annual_returns(values_df, terms.capital)
        report_df = performance.performance_report(values_df, terms.capital)
        return run_concurrently(
            store.spark,
            lambda: store.save(report_df, REPORT_TABLE),
            lambda: store.save(annual_returns_df, "backtest/annual_returns"),
        )[0]

    return run_concurrently(
        store.spark,
        save_values_and_metrics,
        lambda: store.save(backtest.rebalance_trades(terms), "backtest/trades"),
    )[0]


def backtest_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Backtest every portfolio, save the detail tables, and report return, drawdown and Sharpe ratios."""
    return save_backtest(
        Store(spark, out_dir), _build_backtest(spark, data_dir, study), terms
    )


def backtest_csv(
    spark: SparkSession,
    weights_csv: str,
    prices_csv: str,
    out_dir: str | None = None,
    last_day: date = DEFAULT_STUDY.backtest_end,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Backtest a rebalance CSV against a saved price CSV, with the same outputs as ``backtest_report``.

    The weights require ``trade_date``, ``ts_code`` and ``weight`` columns. Add ``portfolio_id`` for multiple portfolios.
    """
    price_feed_df = filter_date_range(
        scan_table_csv(spark, prices_csv, PRICE_FEED_TYPES), None, last_day, "datetime"
    )
    backtest = Backtest(
        read_rebalance_csv(spark, weights_csv),
        Market.from_price_feed(materialize(price_feed_df)),
    )
    return save_backtest(Store(spark, out_dir), backtest, terms)


def cost_sweep(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
    commissions: Sequence[float] = SWEEP_COMMISSIONS,
    exposures: Sequence[float] = SWEEP_EXPOSURES,
) -> DataFrame:
    """Compute each portfolio's performance for every combination of commission rate and exposure."""
    scenarios = [
        replace(terms, commission=c, exposure=x) for c in commissions for x in exposures
    ]
    values_df = _build_backtest(spark, data_dir, study).scenario_values(scenarios)
    commission_array = array_of(double(scenario.commission) for scenario in scenarios)
    exposure_array = array_of(double(scenario.exposure) for scenario in scenarios)
    return performance.performance_report(values_df, terms.capital).selectExpr(
        "portfolio_id",
        f"CAST({commission_array}[scenario] AS DECIMAL(5, 4)) AS commission_rate",
        f"CAST({exposure_array}[scenario] AS DECIMAL(3, 2)) AS exposure",
        "final_value",
        "rnorm",
        "max_drawdown",
    )


def _build_index_backtest(
    snapshots_df: DataFrame, market: Market, study: Study
) -> Backtest:
    """Build a backtest with one portfolio per index. An index with no snapshot in the period is valued as cash."""
    period_snapshots_df = filter_date_range(
        snapshots_df, study.backtest_start, study.backtest_end
    )
    portfolio_ids_df = snapshots_df.selectExpr("index_code AS portfolio_id")
    return Backtest(
        materialize(index_rebalance_table(period_snapshots_df)),
        market,
        portfolios=portfolio_ids_df,
    )


def backtest_indexes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute the daily value of tracking each index's published weights, with standard trade timing and costs."""
    snapshots_df = read_table(spark, data_dir, INDEX_WEIGHTS)
    backtest = _build_index_backtest(
        snapshots_df, load_backtest_market(spark, data_dir, study), study
    )
    return backtest.portfolio_value(terms).withColumnRenamed(
        "portfolio_id", "index_code"
    )


def excess_over_index(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each portfolio's excess return, tracking error and beta against the study's index."""
    market = load_backtest_market(spark, data_dir, study).materialized()
    snapshots_df = read_table(spark, data_dir, INDEX_WEIGHTS)
    benchmark_snapshots_df = snapshots_df.filter(
        F.col("index_code") == study.index_code
    )
    portfolio_values_df, benchmark_values_df = run_concurrently(
        spark,
        lambda: Backtest(_weights(spark, data_dir), market).portfolio_value(terms),
        lambda: _build_index_backtest(
            benchmark_snapshots_df, market, study
        ).portfolio_value(terms),
    )
    return performance.excess_over_benchmark(
        portfolio_values_df, benchmark_values_df, terms.capital
    )
