"""Brute-force reference backtest that tracks cash and positions one day at a time."""

import math
from collections import defaultdict


def simulate_portfolio_values(weight_rows, aligned_prices, config, priority="seq"):
    """Return one portfolio's value at each close, given its target weights and every symbol's filled daily prices."""
    bars_by_date = defaultdict(dict)
    weights_by_date = defaultdict(dict)
    for bar in aligned_prices:
        bars_by_date[bar["trade_date"]][bar["ts_code"]] = bar
    for row in sorted(weight_rows, key=lambda row: row[priority]):
        is_missing = row["weight"] is None or math.isnan(row["weight"])
        weights_by_date[row["trade_date"]].setdefault(
            row["ts_code"], 0 if is_missing else row["weight"]
        )

    cash, positions, signal, values = config.capital, {}, None, []
    for trade_date, bars in sorted(bars_by_date.items()):
        if signal is not None:
            market_values = {
                symbol: quantity * bars[symbol]["open"]
                for symbol, quantity in positions.items()
            }
            equity = cash + sum(market_values.values())
            tradable = [
                symbol
                for symbol in signal
                if (bars.get(symbol, {}).get("open") or 0) > 0
            ]
            targets = {symbol: config.exposure * signal[symbol] for symbol in tradable}
            turnover = sum(
                abs(targets.get(s, 0) - market_values.get(s, 0) / equity)
                for s in {*targets, *market_values}
            )
            equity *= 1 - (config.commission + config.slippage) * turnover
            positions = {
                symbol: weight * equity / bars[symbol]["open"]
                for symbol, weight in targets.items()
            }
            cash = equity * (1 - sum(targets.values()))
        values.append(
            cash
            + sum(
                quantity * bars[symbol]["close"]
                for symbol, quantity in positions.items()
            )
        )
        signal = weights_by_date.get(trade_date)
    return values
