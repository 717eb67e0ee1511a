"""Closed-form computation of portfolio values, trades and profits.

Holdings are fractional and costs are proportional, so period returns and rebalance costs are fractions
of portfolio value that do not depend on its size. They are computed for all periods at once, and a
cumulative product converts them to monetary amounts. With exposure x and per-symbol weight w:

    gain     = sum of w * (close / entry price - 1)             on each day of a period
    drift    = sum of w * (exit price / entry price - 1)        over a whole period
    carried  = w * exit price / entry price                     into the next rebalance
    change   = x * (new w - carried / (1 + x * drift))          share of the portfolio traded
    growth   = (1 + x * drift) * (1 - cost rate * sum of |change|)
    value    = capital * cumulative product of growth * (1 + x * gain)
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.backtest.market import Market
from factorloom.backtest.positions import build_positions
from factorloom.backtest.schedule import (
    PORTFOLIO_DAYS,
    REBALANCE_KEY,
    join_rebalances_by_day,
    build_listings,
    rebalances_fit_broadcast,
)
from factorloom.functions.expressions import array_of, alias_exprs, with_columns
from factorloom.functions.numbers import double
from factorloom.operators.rows import union_panels
from factorloom.settings import DEFAULT_TERMS, Terms
from factorloom.sources.scratch import materialize

# Weight changes below this threshold are treated as floating-point noise rather than trades.
MIN_TRADED_SHARE = 1e-12

_PERIOD_GAIN = "weight * (exit_price / entry_price - 1)"


class Backtest:
    """Backtest all portfolios in a rebalance table against one market. Splits and dividends are ignored.

    ``portfolios`` lists the ids to value and defaults to those in the table. The table and the prices are read
    once to materialize the positions, from which all results are derived.
    """

    def __init__(
        self,
        weights: DataFrame,
        market: Market,
        priority: str = "seq",
        portfolios: DataFrame | None = None,
    ) -> None:
        self.calendar = market.calendar
        listings = materialize(build_listings(weights, market.calendar, priority))
        self._broadcast = rebalances_fit_broadcast(listings)
        self._positions = materialize(
            build_positions(listings, market, self._broadcast)
        )
        self._portfolios = (listings if portfolios is None else portfolios).select(
            "portfolio_id"
        )

    def portfolio_value(self, terms: Terms = DEFAULT_TERMS) -> DataFrame:
        """Return each portfolio's value at every close, net of costs."""
        return self.scenario_values([terms]).drop("scenario")

    def scenario_values(self, scenarios: Sequence[Terms]) -> DataFrame:
        """Return daily portfolio values for several ``Terms`` at once; ``scenario`` is the index in ``scenarios``."""
        exposures = sorted({terms.exposure for terms in scenarios})
        ledger = self._ledger(exposures)
        growth_exprs = {
            f"compounded_{i}": _growth_factor_expr(
                terms, f"turnover_{exposures.index(terms.exposure)}"
            )
            for i, terms in enumerate(scenarios)
        }
        values_expr = array_of(
            f"{double(terms.capital)} * compounded_{i} * (1 + {double(terms.exposure)} * gain)"
            for i, terms in enumerate(scenarios)
        )
        # The ledger omits days on which a portfolio is entirely in cash, so forward-fill its value over them.
        fill_until = f"lead(day, 1, {len(self.calendar)}) {PORTFOLIO_DAYS.ordered} - 1"
        return (
            with_columns(
                _add_cumulative_products(ledger, **growth_exprs),
                until=fill_until,
                values=values_expr,
            )
            .filter("day <= until")
            .selectExpr(
                "portfolio_id", "values", "explode(sequence(day, until)) AS day"
            )
            .selectExpr(
                "portfolio_id",
                f"{self.calendar.day('day')} AS trade_date",
                "posexplode(values) AS (scenario, value)",
            )
        )

    def rebalance_trades(self, terms: Terms = DEFAULT_TERMS) -> DataFrame:
        """Return the buys and sells of every rebalance. Positions are not liquidated at the end of the backtest."""
        trades = self._funded_orders(terms).filter(
            f"abs(change) > {double(MIN_TRADED_SHARE)}"
        )
        traded_value = "abs(change) * wealth"
        return trades.selectExpr(
            "portfolio_id",
            f"{self.calendar.day('day')} AS effective_date",
            "ts_code",
            "IF(change > 0, 'buy', 'sell') AS side",
            "price",
            "abs(change) AS traded_share",
            f"{traded_value} AS traded_value",
            f"{traded_value} * {double(terms.commission)} AS commission",
            f"{traded_value} * {double(terms.slippage)} AS slippage",
        )

    def position_history(self, terms: Terms = DEFAULT_TERMS) -> DataFrame:
        """Return the units held and gross profit per holding period. ``exit_date`` is null for the last period."""
        invested = f"{double(terms.exposure)} * last_invested"
        return (
            self._funded_orders(terms)
            .filter("is_end")
            .selectExpr(
                "portfolio_id",
                "ts_code",
                f"{self.calendar.day('entry_day')} AS entry_date",
                f"{self.calendar.day('day')} AS exit_date",
                f"{invested} * weight / entry_price AS units",
                "entry_price",
                "exit_price",
                f"{invested} * period_gain AS gross_profit",
            )
        )

    def profit_by_symbol(self, terms: Terms = DEFAULT_TERMS) -> DataFrame:
        """Return gross profit and costs per held symbol. The totals reconcile to the portfolio's net profit."""
        traded_value = (
            f"IF(abs(change) > {double(MIN_TRADED_SHARE)}, abs(change) * wealth, 0D)"
        )
        orders_by_symbol = self._funded_orders(terms).groupBy("portfolio_id", "ts_code")
        return orders_by_symbol.agg(
            *alias_exprs(
                n_periods="count(period_gain)",
                gross_profit=f"{double(terms.exposure)} * sum(period_gain * last_invested)",
                costs=f"{double(terms.commission + terms.slippage)} * sum({traded_value})",
            )
        )

    def _orders(self) -> DataFrame:
        """Return one row per rebalance and symbol where a holding period ends or a new position opens.

        The last period ends one day past the end of the calendar. It has a gain but no target weight,
        so it generates no trade.
        """
        boundaries = with_columns(self._positions, is_end="explode(array(true, false))")
        return with_columns(
            boundaries.filter("is_end OR is_new"),
            entry_day="day",
            day="IF(is_end, next_day, day)",
            price="IF(is_end, exit_price, entry_price)",
            target=f"IF(is_end, IF(next_day < {len(self.calendar)}, next_weight, NULL), weight)",
            carried="IF(is_end, weight * exit_price / entry_price, 0D)",
            period_gain=f"IF(is_end, {_PERIOD_GAIN}, NULL)",
        )

    def _order_entries(self, exposures: Sequence[float]) -> DataFrame:
        """Return each order's contribution to the ``drift`` up to its rebalance and to turnover at each exposure."""
        drifts = _sum_by_day(
            with_columns(self._positions, day="next_day", drift=_PERIOD_GAIN), "drift"
        )
        turnover_exprs = {
            f"turnover_{i}": f"abs({_weight_change_expr(x)})"
            for i, x in enumerate(exposures)
        }
        orders = join_rebalances_by_day(
            self._orders(), drifts, "drift", broadcast=self._broadcast
        )
        return orders.select(
            *REBALANCE_KEY,
            "n_shards",
            *alias_exprs(drift="period_gain", **turnover_exprs),
        )

    def _ledger(self, exposures: Sequence[float]) -> DataFrame:
        """Aggregate gain, drift and turnover per portfolio for the first day and every day with holdings or trades."""
        daily_positions = self._positions.selectExpr(
            "*", "posexplode(closes) AS (held, close)"
        )
        gains = daily_positions.selectExpr(
            "portfolio_id",
            "day + held AS day",
            "weight * (close / entry_price - 1) AS gain",
        )
        entries = union_panels(
            with_columns(self._portfolios, day="0"),
            gains,
            self._order_entries(exposures),
        )
        return _sum_by_day(
            entries, "gain", "drift", *(f"turnover_{i}" for i in range(len(exposures)))
        )

    def _funded_orders(self, terms: Terms) -> DataFrame:
        """Return orders with their weight ``change`` and the portfolio values needed to size them.

        ``wealth`` is the value at the order's open, and ``last_invested`` the value just after the previous rebalance.
        """
        rebalances = _sum_by_day(
            self._order_entries([terms.exposure]), "drift", "turnover_0"
        )
        invested = (
            f"{double(terms.capital)} * lag(compounded, 1, 1D) {PORTFOLIO_DAYS.ordered}"
        )
        balances = with_columns(
            _add_cumulative_products(
                rebalances, compounded=_growth_factor_expr(terms, "turnover_0")
            ),
            last_invested=invested,
            wealth=f"{invested} * (1 + {double(terms.exposure)} * drift)",
        )
        orders = join_rebalances_by_day(
            self._orders(),
            balances,
            "drift",
            "wealth",
            "last_invested",
            broadcast=self._broadcast,
        )
        return with_columns(orders, change=_weight_change_expr(terms.exposure))


def _sum_by_day(entries: DataFrame, *columns: str) -> DataFrame:
    """Sum columns per portfolio and day, returning 0 where all values are null."""
    sum_exprs = {name: f"coalesce(sum({name}), 0D)" for name in columns}
    return entries.groupBy(*REBALANCE_KEY).agg(
        *alias_exprs(n_shards="max(n_shards)", **sum_exprs)
    )


def _weight_change_expr(exposure: float) -> str:
    """Return SQL for the target share minus the current share, which is 0 if the portfolio value is zero."""
    x = double(exposure)
    return f"{x} * (target - coalesce(try_divide(carried, 1 + {x} * drift), 0D))"


def _growth_factor_expr(terms: Terms, turnover: str) -> str:
    """Return SQL for the portfolio's growth factor from just after one rebalance to just after the next."""
    cost_rate = double(terms.commission + terms.slippage)
    return f"(1 + {double(terms.exposure)} * drift) * (1 - {cost_rate} * {turnover})"


def _add_cumulative_products(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add the cumulative product of each expression, partitioned by portfolio and ordered by day."""
    window = Window.partitionBy("portfolio_id").orderBy("day")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            name: F.product(F.expr(sql)).over(cumulative_window)
            for name, sql in expressions.items()
        }
    )
