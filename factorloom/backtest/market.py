"""Market data for backtests: the trading calendar and prices."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs
from factorloom.operators.calendar import Calendar, market_calendar
from factorloom.operators.prices import (
    align_to_calendar,
    bars_from_price_feed,
    closing_bars,
)
from factorloom.operators.skew import salted_lookup_large_values
from factorloom.session import run_concurrently
from factorloom.sources.scratch import materialize

# Prices and rebalances up to this size are broadcast. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 256 * 2**20

_BYTES_PER_DAY = 17
_BYTES_PER_SYMBOL = 128


@dataclass(frozen=True)
class Market:
    """The backtest calendar and a price table with one row of ``opens`` and ``closes`` arrays per symbol.

    The arrays are indexed by day number and span the whole calendar, so joining a position to its
    prices produces a single row rather than one row per day held.
    """

    calendar: Calendar
    prices: DataFrame
    n_symbols: int

    @classmethod
    def from_raw_bars(cls, raw_bars: DataFrame) -> "Market":
        """Build a market from vendor bars for the backtest period, which may include duplicates and corrections."""
        return cls._from_bars(closing_bars(raw_bars), raw_bars)

    @classmethod
    def from_price_feed(cls, feed: DataFrame) -> "Market":
        """Build a market from a saved price table already filtered to the backtest period."""
        bars = bars_from_price_feed(feed)
        return cls._from_bars(bars, bars)

    @classmethod
    def _from_bars(cls, bars: DataFrame, raw_bars: DataFrame) -> "Market":
        calendar, n_symbols = run_concurrently(
            bars.sparkSession,
            lambda: market_calendar(raw_bars),
            lambda: raw_bars.select("ts_code").distinct().count(),
        )
        prices = (
            align_to_calendar(bars, calendar)
            .groupBy("ts_code")
            .agg(
                *alias_exprs(days="sort_array(collect_list(struct(day, open, close)))")
            )
            .selectExpr("ts_code", "days.open AS opens", "days.close AS closes")
        )
        return cls(calendar, prices, n_symbols)

    @property
    def is_broadcast(self) -> bool:
        """Whether the price table is small enough to broadcast."""
        return _arrays_fit_broadcast(self.n_symbols, len(self.calendar))

    def materialized(self) -> "Market":
        """Return a copy with the prices materialized for reuse across backtests."""
        return replace(self, prices=materialize(self.prices))

    def attach_prices(self, listings: DataFrame, how: str) -> DataFrame:
        """Join each listing to its symbol's price arrays."""
        return join_symbol_arrays(
            listings, self.prices, self.n_symbols, len(self.calendar), how
        )


def join_symbol_arrays(
    listings: DataFrame, arrays: DataFrame, n_symbols: int, n_days: int, how: str
) -> DataFrame:
    """Join listings to a table with one or two arrays of daily values per symbol, handling skew on the symbol."""
    if _arrays_fit_broadcast(n_symbols, n_days):
        return listings.join(F.broadcast(arrays), "ts_code", how)
    return salted_lookup_large_values(
        listings, arrays, "ts_code", "portfolio_id, day", how
    )


def can_broadcast(n_bytes: int) -> bool:
    """Return whether a table of this size is within the backtest broadcast threshold."""
    return n_bytes <= MAX_BROADCAST_BYTES


def _arrays_fit_broadcast(n_symbols: int, n_days: int) -> bool:
    return can_broadcast(n_symbols * (_BYTES_PER_SYMBOL + _BYTES_PER_DAY * n_days))
