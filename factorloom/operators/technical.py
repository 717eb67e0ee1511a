"""Returns and technical factors computed from the closing price.

Periods are counted in rows, so the same operators work on monthly and daily tables. Each adds columns
to a table with one row per symbol and date. A single window adds lag and lead price columns, and the
factors are arithmetic expressions over those. This is twice as fast as sliding window frames, which
Spark re-aggregates for every row, and missing prices propagate to rolling values automatically.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from factorloom.columns import FLAGS, LABEL, MOVING_AVERAGES, TRAILING_RETURN
from factorloom.functions.expressions import with_columns
from factorloom.functions.numbers import double, nan_to_null, percent_change
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.resample import MONTHS
from factorloom.operators.versions import DAY_KEY

# Window lengths in rows.
AVERAGE_PERIODS = (3, 6, 9, 12)
VOLATILITY_PERIODS = 24
RSI_PERIODS = 14

# Moving averages of a constant price differ by floating-point error, which must not count as a crossover.
CROSS_TOLERANCE = 1e-9

_NAN = "double('NaN')"
_FORWARD_RETURN = {LABEL: percent_change("_ago0", "_next")}
_TRAILING_RETURN = {TRAILING_RETURN: percent_change("_ago1", "_ago0")}
_MOMENTUM = {"momentum": "_ago0 - _ago1"}
_PRICE_CHANGES = _FORWARD_RETURN | _TRAILING_RETURN | _MOMENTUM


def _apply_price_formulas(
    rows: DataFrame,
    formulas: dict[str, str],
    n_prices: int,
    timeline: TimeSeriesWindow,
    price: str = "close",
) -> DataFrame:
    """Add formula columns over the lagged prices (``_ago<n>``), next price (``_next``) and row number (``_number``).

    Within the formulas, a missing price is NaN. It propagates like null but needs no null checks,
    which would make the generated code too large for the JVM to compile.
    """
    lagged_df = rows.selectExpr("*", f"coalesce({price}, {_NAN}) AS _ago0").selectExpr(
        "*",
        *(
            f"lag(_ago0, {n}, {_NAN}) {timeline.ordered} AS _ago{n}"
            for n in range(1, n_prices)
        ),
        f"lead(_ago0, 1, {_NAN}) {timeline.ordered} AS _next",
        f"row_number() {timeline.ordered} AS _number",
    )
    output_exprs = (f"{nan_to_null(sql)} AS {name}" for name, sql in formulas.items())
    return lagged_df.selectExpr(*rows.columns, *output_exprs)


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _moving_average_formulas(periods: Sequence[int]) -> dict[str, str]:
    return {
        f"ma{n}": f"{_sum_expr(f'_ago{lag}' for lag in range(n))} / {double(n)}"
        for n in periods
    }


def _volatility_formula(periods: int) -> dict[str, str]:
    # Shift by the current price to avoid precision loss and get exactly 0 for a constant price.
    deviations = [f"(_ago{n} - _ago0)" for n in range(1, periods)]
    sum_of_squares = _sum_expr(f"pow({deviation}, 2D)" for deviation in deviations)
    centred_sum_of_squares = (
        f"{sum_of_squares} - pow({_sum_expr(deviations)}, 2D) / {double(periods)}"
    )
    return {"volatility": f"sqrt(({centred_sum_of_squares}) / {double(periods - 1)})"}


def _rsi_formula(periods: int) -> dict[str, str]:
    changes = [f"nanvl(_ago{n} - _ago{n + 1}, 0D)" for n in range(periods)]
    total_abs_change = _sum_expr(f"abs({change})" for change in changes)
    # Total gains = (total absolute change + net change) / 2.
    rsi_expr = f"50 + 50 * try_divide({_sum_expr(changes)}, {total_abs_change})"
    return {"rsi": f"IF(_number >= {periods}, {rsi_expr}, NULL)"}


def forward_return(
    rows: DataFrame, timeline: TimeSeriesWindow = MONTHS, price: str = "close"
) -> DataFrame:
    """Add the label: the percentage return from this row to the next."""
    return _apply_price_formulas(rows, _FORWARD_RETURN, 1, timeline, price)


def trailing_return(
    rows: DataFrame, timeline: TimeSeriesWindow = MONTHS, price: str = "close"
) -> DataFrame:
    """Add the percentage return since the previous row."""
    return _apply_price_formulas(rows, _TRAILING_RETURN, 2, timeline, price)


def momentum(rows: DataFrame, timeline: TimeSeriesWindow = MONTHS) -> DataFrame:
    """Add the price difference from the previous row."""
    return _apply_price_formulas(rows, _MOMENTUM, 2, timeline)


def moving_averages(
    rows: DataFrame,
    timeline: TimeSeriesWindow = MONTHS,
    periods: Sequence[int] = AVERAGE_PERIODS,
) -> DataFrame:
    """Add simple moving averages ``ma<n>`` of the close, null until n closes are available."""
    return _apply_price_formulas(
        rows, _moving_average_formulas(periods), max(periods), timeline
    )


def ma_cross_flags(
    rows: DataFrame, short_period: int = 3, long_periods: Sequence[int] = (9, 12)
) -> DataFrame:
    """Add flags that are 1 while the short moving average is above a long one and 0 otherwise, never null."""
    flag_template = f"IF(ma{short_period} - ma{{}} > {double(CROSS_TOLERANCE)}, 1, 0)"
    return with_columns(
        rows,
        **{
            f"ma{short_period}_cross_ma{n}": flag_template.format(n)
            for n in long_periods
        },
    )


def rolling_volatility(
    rows: DataFrame,
    timeline: TimeSeriesWindow = MONTHS,
    periods: int = VOLATILITY_PERIODS,
) -> DataFrame:
    """Add the rolling sample standard deviation of the price level, null until the window is full."""
    return _apply_price_formulas(rows, _volatility_formula(periods), periods, timeline)


def rsi(
    rows: DataFrame, timeline: TimeSeriesWindow = MONTHS, periods: int = RSI_PERIODS
) -> DataFrame:
    """Add the unsmoothed relative strength index: gains as a percentage of total absolute change.

    Missing changes count as 0. The index is null during warm-up and when the price is constant.
    """
    return _apply_price_formulas(rows, _rsi_formula(periods), periods + 1, timeline)


def technical_factors(
    rows: DataFrame, timeline: TimeSeriesWindow = MONTHS
) -> DataFrame:
    """Add all returns, technical factors and crossover flags using a single window."""
    rolling_formulas = (
        _moving_average_formulas(AVERAGE_PERIODS)
        | _volatility_formula(VOLATILITY_PERIODS)
        | _rsi_formula(RSI_PERIODS)
    )
    return ma_cross_flags(
        _apply_price_formulas(
            rows, _PRICE_CHANGES | rolling_formulas, VOLATILITY_PERIODS, timeline
        )
    )


def daily_factors(bars_df: DataFrame) -> DataFrame:
    """Return the close, returns and technical factors for each bar. Days without a bar are skipped."""
    factors_df = technical_factors(
        bars_df.select(*DAY_KEY, "close"), TimeSeriesWindow("trade_date")
    )
    rolling_columns = (*MOVING_AVERAGES, *FLAGS, "volatility", "rsi")
    return factors_df.selectExpr(*DAY_KEY, "close", *_PRICE_CHANGES, *rolling_columns)
