"""Streaming jobs that incrementally update tables from daily bars."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import LABEL, MONTH_KEY
from factorloom.functions.aggregates import (
    field_version_exprs,
    last_non_null_with_versions,
    month_order_key,
)
from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.prices import closing_bars, project_price_feed
from factorloom.operators.rows import drop_missing_close, filter_date_range
from factorloom.operators.skew import KeySet
from factorloom.operators.technical import VOLATILITY_PERIODS, daily_factors
from factorloom.operators.versions import DAY_KEY, latest_versions
from factorloom.plans.inputs import read_universe
from factorloom.settings import DEFAULT_STUDY, Study
from factorloom.sources.catalog import DAILY_BARS
from factorloom.sources.store import Store
from factorloom.streaming.arrivals import AVAILABLE_NOW, Pace, run_file_stream


def stream_price_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the universe's daily bars into the price table. A correction replaces the earlier bar."""
    store = Store(spark, out_dir)
    feed_table = store.table("price_feed", DAY_KEY)
    universe = KeySet.of(read_universe(spark, data_dir, study), "ts_code")

    def upsert_batch(bars_df: DataFrame) -> None:
        valid_df = drop_missing_close(
            filter_date_range(bars_df, study.backtest_start, None)
        )
        feed_table.upsert(universe.keep(valid_df), closing_bars)

    run_file_stream(data_dir, [DAILY_BARS], store, "price_feed", pace, upsert_batch)
    return project_price_feed(feed_table.read())


def _merge_months(months: DataFrame) -> DataFrame:
    return months.groupBy(*MONTH_KEY).agg(
        *alias_exprs(
            last_trade_date="max(last_trade_date)",
            days="bit_or(days)",
            **last_non_null_with_versions(DAILY_BARS.fields),
        )
    )


def stream_month_end_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each symbol's last non-null values per month. Values are not forward-filled across months.

    The table stores a bitmask of each month's trading days and each value's version, so the stream is stateless.
    """
    store = Store(spark, out_dir)
    table = store.table("month_end_bars", MONTH_KEY)

    def upsert_batch(bars_df: DataFrame) -> None:
        updates_df = with_columns(
            bars_df,
            month_end="last_day(trade_date)",
            last_trade_date="trade_date",
            days="shiftleft(1L, day(trade_date) - 1)",
            **field_version_exprs(DAILY_BARS.fields, month_order_key("trade_date")),
        )
        table.upsert(updates_df.drop("trade_date", "seq"), _merge_months)

    run_file_stream(data_dir, [DAILY_BARS], store, "month_end_bars", pace, upsert_batch)
    n_days_expr = "bigint(bit_count(days)) AS n_days"
    return table.read().selectExpr(
        *MONTH_KEY, "last_trade_date", n_days_expr, *DAILY_BARS.fields
    )


def _newest(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows for each symbol."""
    ranked_df = with_columns(
        df, _age=f"row_number() {TimeSeriesWindow('trade_date DESC').ordered}"
    )
    return ranked_df.filter(f"_age <= {n_rows}").drop("_age")


def _keep_recent_closes(closes: DataFrame) -> DataFrame:
    """Return the lookback window for the latest signals. Bars are never deleted, so older closes can be dropped."""
    return _newest(latest_versions(closes), VOLATILITY_PERIODS)


def stream_latest_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the latest daily technical factors for each symbol."""
    store = Store(spark, out_dir)
    closes_table = store.table("recent_closes")
    signals_table = store.table("latest_signals")

    def update_signals(bars_df: DataFrame) -> None:
        updated_df = closes_table.upsert(
            drop_missing_close(bars_df).select(*DAY_KEY, "close", "seq"),
            _keep_recent_closes,
        )
        signals_table.replace(_newest(daily_factors(updated_df), 1).drop(LABEL))

    run_file_stream(
        data_dir, [DAILY_BARS], store, "latest_signals", pace, update_signals
    )
    return signals_table.read()
