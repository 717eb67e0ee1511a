"""Daily prices: bar deduplication, the backtest price table, calendar alignment and price adjustment."""

from pyspark.sql import DataFrame

from factorloom.columns import MONTH_KEY
from factorloom.functions.expressions import with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.asof import as_of_join
from factorloom.operators.calendar import Calendar
from factorloom.operators.resample import (
    extend_months,
    forward_fill,
    last_values_per_month,
)
from factorloom.operators.rows import drop_missing_close
from factorloom.operators.universe import restrict_to_universe
from factorloom.operators.versions import DAY_KEY, latest_versions
from factorloom.sources.catalog import DAILY_BARS

PRICES = ("open", "high", "low", "close")

PRICE_FEED_TYPES = {
    "datetime": "date",
    "ts_code": "string",
    **dict.fromkeys((*PRICES, "volume"), "double"),
    "openinterest": "int",
}


def closing_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and day, keeping the latest version with a non-null close."""
    return latest_versions(
        drop_missing_close(raw_bars).select(*DAY_KEY, *DAILY_BARS.fields, "seq")
    )


def project_price_feed(bars_df: DataFrame) -> DataFrame:
    """Project bars to the schema that charting and trading tools expect. Open interest is 0 for stocks."""
    return bars_df.selectExpr(
        "trade_date AS datetime",
        "ts_code",
        *PRICES,
        "vol AS volume",
        "0 AS openinterest",
    )


def bars_from_price_feed(feed_df: DataFrame) -> DataFrame:
    """Convert a price feed back to the bar schema; the inverse of ``project_price_feed``."""
    return feed_df.selectExpr(
        "ts_code", "datetime AS trade_date", *PRICES, "volume AS vol"
    )


def build_daily_price(raw_bars: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Build a universe's price table with one shuffle of only its bars. Days without a bar are not filled."""
    return project_price_feed(closing_bars(restrict_to_universe(raw_bars, universe_df)))


def align_to_calendar(bars_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per symbol and calendar ``day``, forward-filling days without a bar.

    ``bars_df`` must be unique by symbol and date. Each bar is repeated until the day before the next
    one. Days from the start of the calendar until a symbol's first bar have null values.
    """
    day_window = TimeSeriesWindow("bar_day")
    indexed_df = with_columns(bars_df, bar_day=calendar.number("trade_date")).filter(
        "bar_day IS NOT NULL"
    )
    intervals_df = with_columns(
        forward_fill(indexed_df, DAILY_BARS.fields, day_window),
        first_day=f"IF(row_number() {day_window.ordered} = 1, 0, bar_day)",
        last_day=f"lead(bar_day, 1, {len(calendar)}) {day_window.ordered} - 1",
    )
    return with_columns(
        intervals_df, day="explode(sequence(first_day, last_day))"
    ).selectExpr(
        "ts_code",
        "day",
        f"{calendar.day('day')} AS trade_date",
        *(f"IF(day < bar_day, NULL, {price}) AS {price}" for price in PRICES),
        "IF(day < bar_day, NULL, vol) AS volume",
        "IF(day < bar_day, NULL, 0) AS openinterest",
        "day = bar_day AS has_bar",
    )


def monthly_adjusted_close(raw_bars: DataFrame, adj_factors_df: DataFrame) -> DataFrame:
    """Compute ``adj_close``: each month's last close times the adjustment factor as of that close's date.

    Only the last bar of each month is needed, so bars are aggregated by month before the as-of join.
    """
    dated_df = with_columns(raw_bars, close_date="IF(close IS NULL, NULL, trade_date)")
    monthly_df = last_values_per_month(dated_df, ["close", "close_date"], "trade_date")
    valid_factors_df = adj_factors_df.filter("adj_factor IS NOT NULL").select(
        *DAY_KEY, "adj_factor", "seq"
    )
    latest_factors_df = latest_versions(valid_factors_df).drop("seq")
    joined_df = as_of_join(
        monthly_df, latest_factors_df, "coalesce(close_date, month_end)", "trade_date"
    )
    adjusted_df = joined_df.selectExpr(*MONTH_KEY, "close * adj_factor AS adj_close")
    return extend_months(forward_fill(adjusted_df, ["adj_close"]))
