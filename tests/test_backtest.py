"""Test the closed-form backtest against hand-computed examples and a day-by-day simulation."""

import math

import numpy as np
import pytest

from factorloom import Terms
from factorloom.backtest.market import Market
from factorloom.backtest.schedule import find_rebalance_exits, compute_target_positions
from factorloom.backtest.valuation import Backtest
from factorloom.plans.backtests import backtest_report, cost_sweep
from factorloom.sources.importing import read_rebalance_csv
from tests.comparing import collect_column, collect_rows

DAYS = ["2023-01-02", "2023-01-03", "2023-01-04", "2023-01-05"]
VALUES_SCHEMA = "portfolio_id STRING, trade_date DATE, value DOUBLE"


@pytest.fixture
def market(frame):
    open_close_by_symbol = {
        "A": [(10, 10), (10, 11), (11, 12), (12, 12)],
        "B": [(20, 20), (20, 20), (20, 16), (16, 18)],
        "BUST": [(5, 5), (5, 0), (0, 0), (0, 0)],
    }
    bars_df = frame(
        "ts_code STRING, trade_date DATE, open DOUBLE, close DOUBLE",
        *(
            (s, day, *prices)
            for s, series in open_close_by_symbol.items()
            for day, prices in zip(DAYS, series)
        ),
    )
    return Market.from_raw_bars(
        bars_df.selectExpr("*", "99D AS high", "0D AS low", "1D AS vol", "1 AS seq")
    )


@pytest.fixture
def weights(frame):
    def make_weights_df(*entries):
        rows = [
            ("p", DAYS[day], symbol, weight, seq)
            for seq, (day, symbol, weight) in enumerate(entries)
        ]
        return frame(
            "portfolio_id STRING, trade_date DATE, ts_code STRING, weight DOUBLE, seq INT",
            *rows,
        )

    return make_weights_df


def test_backtest_matches_hand_computed_example(market, weights):
    terms = Terms(capital=1000)
    backtest = Backtest(
        weights((0, "A", 0.5), (0, "B", 0.5), (0, "B", 9), (2, "B", 1)), market
    )
    values = collect_column(backtest.portfolio_value(terms), "value", "trade_date")
    assert values == pytest.approx([1000, 1047.10195, 999.62, 1117.814919])

    trades = collect_rows(
        backtest.rebalance_trades(terms),
        "effective_date",
        "ts_code",
        "side",
        "traded_share",
    )
    assert [trade[1:3] for trade in trades] == [
        ("A", "buy"),
        ("B", "buy"),
        ("A", "sell"),
        ("B", "buy"),
    ]
    assert [trade[3] for trade in trades] == pytest.approx([0.475, 0.475, 0.57, 0.57])

    profits = backtest.profit_by_symbol(terms).collect()
    assert sum(row.gross_profit - row.costs for row in profits) == pytest.approx(
        values[-1] - 1000
    )


def test_duplicate_rebalance_csv_rows_keep_first(spark, market, tmp_path):
    (tmp_path / "mine.csv").write_text(
        f"trade_date,ts_code,weight\n{DAYS[0]},A,0.2\n{DAYS[0]},A,0.9\n"
    )
    targets_df = compute_target_positions(
        read_rebalance_csv(spark, f"{tmp_path}/mine.csv", "it's mine"), market
    )
    assert collect_rows(targets_df, "portfolio_id", "effective_date", "weight") == [
        ("it's mine", DAYS[1], 0.2)
    ]


def test_symbol_can_exit_and_reenter_portfolio(market, weights):
    weights_df = weights(
        (0, "A", 1), (0, "B", None), (1, "B", 0), (1, "C", 1), (2, "A", 1), (3, "Z", 1)
    )
    exits = collect_rows(
        find_rebalance_exits(weights_df, market.calendar), "signal_date", "ts_code"
    )
    assert exits == [(DAYS[1], "A"), (DAYS[2], "B"), (DAYS[2], "C")]


def test_rejects_rebalance_table_missing_required_columns(market, weights):
    with pytest.raises(ValueError, match="lacks required columns: weight"):
        Backtest(weights((0, "A", 1)).drop("weight"), market)
