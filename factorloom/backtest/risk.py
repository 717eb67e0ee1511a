"""Risk metrics for target holdings, using historical simulation over the past year's daily returns."""

from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame

from factorloom.backtest.market import join_symbol_arrays
from factorloom.backtest.performance import TRADING_DAYS_PER_YEAR
from factorloom.functions.expressions import array_of, alias_exprs, with_columns
from factorloom.functions.numbers import zero_below
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.calendar import Calendar, market_calendar
from factorloom.operators.prices import closing_bars
from factorloom.operators.technical import trailing_return
from factorloom.operators.versions import DAY_KEY
from factorloom.sources.scratch import materialize

# The tail is the worst 1/20 of the scenarios, which gives a 95% confidence level.
TAIL_PROBABILITY_INVERSE = 20

# Risk metrics below this threshold are treated as floating-point noise.
MIN_RISK = 1e-12

_REBALANCE_KEY = ("portfolio_id", "signal_date")


def compute_scenario_returns(
    targets: DataFrame,
    raw_bars: DataFrame,
    first_signal: date,
    n_scenarios: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute historical ``scenarios`` for each rebalance in ``compute_target_positions`` output.

    The scenarios are the rebalance's returns on the most recent trading days up to its signal date. A symbol's
    return is 0 on days without a bar. Returns are stored as one array per symbol, so the join produces one row per
    position rather than one per scenario. Range partitioning co-locates small rebalances and splits large ones,
    so most of the aggregation happens before the shuffle.
    """
    trading_days = market_calendar(raw_bars).days
    calendar = Calendar(
        trading_days[
            max(bisect_left(trading_days, first_signal) - n_scenarios + 1, 0) :
        ]
    )
    returns = materialize(_build_return_arrays(raw_bars, calendar))

    shares = materialize(targets.select(*_REBALANCE_KEY, "ts_code", "target_share"))
    indexed = with_columns(
        shares.repartitionByRange(*_REBALANCE_KEY, "ts_code"),
        day=calendar.number("signal_date"),
    )
    positions = join_symbol_arrays(
        indexed, returns, returns.count(), len(calendar), "left"
    )
    sums = array_of(
        f"coalesce(sum(target_share * get(returns, day - {lag})), 0D)"
        for lag in range(n_scenarios)
    )
    return (
        positions.groupBy(*_REBALANCE_KEY, "day")
        .agg(*alias_exprs(scenarios=f"slice({sums}, 1, day + 1)"))
        .drop("day")
    )


def compute_risk_metrics(rebalances: DataFrame) -> DataFrame:
    """Compute annualized volatility, daily VaR and expected shortfall from ``compute_scenario_returns`` output."""

    def mean_expr(values: str, term: str = "value") -> str:
        return f"aggregate({values}, 0D, (total, value) -> total + {term}) / size({values})"

    tail_expr = f"slice(sort_array(scenarios), 1, int(ceil(size(scenarios) / {TAIL_PROBABILITY_INVERSE})))"
    metric_exprs = {
        "volatility": f"sqrt({TRADING_DAYS_PER_YEAR} * {mean_expr('scenarios', 'pow(value - average, 2)')})",
        "value_at_risk": "-element_at(tail, -1)",
        "expected_shortfall": f"-{mean_expr('tail')}",
    }
    metrics = with_columns(
        with_columns(rebalances, average=mean_expr("scenarios"), tail=tail_expr),
        **metric_exprs,
    )
    thresholded_exprs = {name: zero_below(name, MIN_RISK) for name in metric_exprs}
    return metrics.select(
        *_REBALANCE_KEY,
        *alias_exprs(n_days="bigint(size(scenarios))", **thresholded_exprs),
    )


def _build_return_arrays(raw_bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Build each symbol's array of fractional ``returns``, indexed by day number up to its last bar."""
    window = TimeSeriesWindow("trade_date")
    daily_returns = trailing_return(
        closing_bars(raw_bars).select(*DAY_KEY, "close"), window
    )
    indexed = with_columns(daily_returns, day=calendar.number("trade_date")).filter(
        "day IS NOT NULL"
    )
    zero_padding = f"array_repeat(0D, day - lag(day, 1, -1) {window.ordered} - 1)"
    segments = with_columns(
        indexed, stretch=f"{zero_padding} || array(shift_predict_value / 100)"
    )
    sorted_segments = "sort_array(collect_list(struct(day, stretch))).stretch"
    return segments.groupBy("ts_code").agg(
        *alias_exprs(returns=f"flatten({sorted_segments})")
    )
