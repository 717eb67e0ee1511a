"""Build positions from a rebalance table.

Positions are partitioned by portfolio and shard, so partial aggregation reduces them before a shuffle.
"""

from pyspark.sql import DataFrame

from factorloom.backtest.market import Market
from factorloom.backtest.schedule import build_listing_periods
from factorloom.functions.expressions import with_columns
from factorloom.functions.windows import TimeSeriesWindow

SHARD_KEY = ("portfolio_id", "shard")


def build_positions(
    stored_listings: DataFrame, market: Market, broadcast_rebalances: bool = False
) -> DataFrame:
    """Return one row per portfolio, symbol and holding period, from ``day`` to ``next_day``.

    ``exit_price`` is the open on ``next_day``, or the final close for the last period. ``closes``
    holds the period's daily closes. ``next_weight`` is the symbol's weight in the next period,
    and ``is_new`` is true if the symbol was not held in the previous period.
    """
    periods = build_listing_periods(
        stored_listings, market.calendar, broadcast_rebalances
    ).filter("weight <> 0")
    if market.is_broadcast:
        priced = _attach_prices(periods.repartition(*SHARD_KEY), market)
    else:
        priced = _attach_prices(periods, market).repartition(*SHARD_KEY)

    # Portfolio ids are long and share a common prefix, so sorting is faster with the symbol first.
    symbol_window = TimeSeriesWindow("day", ["ts_code", *SHARD_KEY]).ordered
    return with_columns(
        priced,
        next_weight=f"IF(lead(day) {symbol_window} = next_day, lead(weight) {symbol_window}, 0D)",
        is_new=f"NOT lag(next_day) {symbol_window} <=> day",
    )


def _attach_prices(periods: DataFrame, market: Market) -> DataFrame:
    """Keep periods with a positive entry price and add their entry price, exit price and daily closes."""
    is_last_period = f"next_day = {len(market.calendar)}"
    valid_periods = market.attach_prices(periods, "inner").filter("opens[day] > 0")
    return valid_periods.selectExpr(
        *periods.columns,
        "opens[day] AS entry_price",
        f"IF({is_last_period}, closes[next_day - 1], opens[next_day]) AS exit_price",
        "slice(closes, day + 1, next_day - day) AS closes",
    )
