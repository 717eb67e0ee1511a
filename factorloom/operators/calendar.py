"""Trading calendars, derived from the dates that have price data."""

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame

from factorloom.functions.dates import day_bitset_agg, bitset_to_dates
from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.numbers import int_array
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.rows import drop_missing_close

# Lookup tables list every date only in gaps of up to this many days, so an outlier date does not inflate them.
MAX_LISTED_GAP = 366


@dataclass(frozen=True)
class Calendar:
    """Sorted dates indexed from 0, with SQL expressions for date-to-index and index-to-date lookups.

    A calendar has at most 366 entries per year regardless of the number of symbols. It is embedded in the query
    plan as an array literal, so lookups need no join and are not affected by data skew on high-volume dates.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "trade_date") -> "Calendar":
        """Build a calendar from the distinct non-null dates in a column."""
        distinct_dates = df.select(column).distinct().collect()
        return cls(tuple(sorted(day for (day,) in distinct_dates if day)))

    def __len__(self) -> int:
        return len(self.days)

    def number(self, date_expr: str) -> str:
        """Return SQL for the index of a date, which is null if that date is not in the calendar."""
        index_by_offset = {offset: index for index, offset in enumerate(self._offsets)}
        return f"nullif({self._by_date(date_expr, lambda offset: index_by_offset.get(offset, -1))}, -1)"

    def day(self, index_expr: str) -> str:
        """Return SQL for the date at an index, which is null if the index is out of range."""
        return f"date_from_unix_date(get({int_array(self._offsets)}, {index_expr}))"

    def on_or_before(self, date_expr: str) -> str:
        """Return SQL for the latest calendar day on or before a date, which is null if there is none."""
        latest = self._by_date(
            date_expr,
            lambda offset: self._offsets[bisect_right(self._offsets, offset) - 1],
        )
        return f"date_from_unix_date({latest})"

    @cached_property
    def _offsets(self) -> list[int]:
        return [(day - date(1970, 1, 1)).days for day in self.days]

    def _by_date(self, date_expr: str, value_at: Callable[[int], int]) -> str:
        """Return SQL for an array lookup by date. Each long gap uses one entry, as do all dates after the last day."""
        if not self.days:
            return "CAST(NULL AS INT)"
        gaps = [
            (before, after)
            for before, after in pairwise(self._offsets)
            if after - before > MAX_LISTED_GAP
        ]
        range_starts = [self._offsets[0], *(gap[1] for gap in gaps)]
        range_ends = [*(gap[0] for gap in gaps), self._offsets[-1]]
        offset = f"unix_date({date_expr})"
        values = []
        cases = []
        for start, end in zip(range_starts, range_ends):
            cases.append(
                f"WHEN {offset} >= {start} THEN least({offset}, {end + 1}) - ({start - len(values)})"
            )
            values += map(value_at, range(start, end + 2))
        return f"get({int_array(values)}, CASE {' '.join(reversed(cases))} END)"


def market_calendar(bars: DataFrame) -> Calendar:
    """Build a calendar of the dates on which any symbol has a closing price."""
    return Calendar.of(drop_missing_close(bars))


def trading_days_by_month(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and month, with a ``days`` bitset of the dates that have a bar."""
    grouped = bars.groupBy("ts_code", *alias_exprs(month_end="last_day(trade_date)"))
    return grouped.agg(*alias_exprs(days=day_bitset_agg("trade_date")))


def _explode_trading_days(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.selectExpr(
        "ts_code", f"explode({bitset_to_dates('days', 'month_end')}) AS trade_date"
    )


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each trading day with its symbol count, the next trading day, and a last-of-month flag."""
    calendar = market_calendar(bars)
    symbol_days = _explode_trading_days(trading_days_by_month(drop_missing_close(bars)))
    daily_counts = symbol_days.groupBy("trade_date").agg(
        *alias_exprs(n_symbols="count(*)")
    )
    with_next_date = with_columns(
        daily_counts,
        next_trade_date=calendar.day(f"{calendar.number('trade_date')} + 1"),
    )
    return with_columns(
        with_next_date,
        is_month_last="coalesce(next_trade_date > last_day(trade_date), true)",
    )


def snap_to_market_trading_day(
    df: DataFrame, calendar: Calendar, column: str = "trade_date"
) -> DataFrame:
    """Set ``trade_date`` to the last market trading day on or before ``column``, or null. Requires no shuffle."""
    return with_columns(df, trade_date=calendar.on_or_before(column))


def suspension_spans(bars: DataFrame) -> DataFrame:
    """Return each run of consecutive market trading days that a symbol missed between two of its own trading days."""
    calendar = market_calendar(bars)
    monthly_df = trading_days_by_month(drop_missing_close(bars)).repartition("ts_code")
    symbol_days = with_columns(
        _explode_trading_days(monthly_df), day=calendar.number("trade_date")
    )
    with_previous_day = with_columns(
        symbol_days, previous=f"lag(day) {TimeSeriesWindow('day').ordered}"
    )
    return with_previous_day.filter("day > previous + 1").select(
        "ts_code",
        *alias_exprs(
            first_missed=calendar.day("previous + 1"),
            last_missed=calendar.day("day - 1"),
            n_days="bigint(day - previous - 1)",
            resume_date="trade_date",
        ),
    )
