"""Reports on a backtest's trades."""

from pyspark.sql import DataFrame

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.operators.rows import drop_missing_close, union_panels
from factorloom.operators.skew import look_up


def summarize_turnover_and_costs(trades: DataFrame) -> DataFrame:
    """Aggregate trade counts, two-way turnover (buys plus sells) and costs per portfolio and year."""
    return trades.groupBy(
        "portfolio_id", *alias_exprs(year="year(effective_date)")
    ).agg(
        *alias_exprs(
            n_rebalances="count(DISTINCT effective_date)",
            n_buys="count_if(side = 'buy')",
            n_sells="count_if(side = 'sell')",
            turnover="sum(traded_share)",
            traded_value="sum(traded_value)",
            commission="sum(commission)",
            slippage="sum(slippage)",
        )
    )


def find_untradable_trades(
    trades: DataFrame, raw_bars: DataFrame, price_limits: DataFrame
) -> DataFrame:
    """Find trades that could not have executed because of a missing bar or a price limit, with the ``reason``."""
    key_exprs = ("ts_code", "trade_date AS effective_date")
    bars = drop_missing_close(raw_bars).selectExpr(*key_exprs, "true AS has_bar")
    limits = price_limits.selectExpr(*key_exprs, "up_limit", "down_limit", "seq")
    market_conditions = (
        union_panels(bars, limits)
        .groupBy("ts_code", "effective_date")
        .agg(
            *alias_exprs(
                has_bar="bool_or(has_bar)",
                up_limit="max_by(up_limit, seq)",
                down_limit="max_by(down_limit, seq)",
            )
        )
    )
    join_keys = ["ts_code", "effective_date"]
    joined = look_up(trades, market_conditions, join_keys, "portfolio_id", "left")
    flagged = with_columns(
        joined,
        reason="CASE WHEN has_bar IS NULL THEN 'no_bar'"
        " WHEN side = 'buy' AND price >= up_limit THEN 'limit_up'"
        " WHEN side = 'sell' AND price <= down_limit THEN 'limit_down' END",
    )
    untradable = flagged.filter("reason IS NOT NULL")
    return untradable.select(
        "portfolio_id", "effective_date", "ts_code", "side", "traded_value", "reason"
    )
