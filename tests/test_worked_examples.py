"""End-to-end job tests on a market dataset small enough to compute the expected results by hand."""

from datetime import date, datetime

import numpy as np
import pytest

from factorloom import Terms
from factorloom.columns import FEATURES, LABEL
from factorloom.plans import backtests, factors, lookups, market, panel, quality, scores
from factorloom.sources.catalog import (
    ADJ_FACTORS,
    DAILY_BARS,
    INDEX_WEIGHTS,
    MONEY_FLOW,
    PRICE_LIMITS,
    REBALANCE_WEIGHTS,
)
from tests import made_up
from tests.comparing import INPUT_TABLES, collect_column, collect_rows

ZERO_COST_TERMS = Terms(capital=1000, exposure=1, commission=0, slippage=0)

# Rows are (symbol, trade date, open, close). B is suspended on January 5, and A has a stock split in February.
BARS = [
    ("A", "20230102", 10, 10),
    ("A", "20230103", 10, 12),
    ("A", "20230104", 12, 8),
    ("A", "20230105", 10, 15),
    ("A", "20230206", 6, 6),
    ("B", "20230102", 20, 20),
    ("B", "20230103", 20, 20),
    ("B", "20230104", 20, 20),
]
ROWS_BY_TABLE = {
    DAILY_BARS: [
        (symbol, day, open_price, None, None, close, 1)
        for symbol, day, open_price, close in BARS
    ],
    ADJ_FACTORS: [("A", "20230102", 1), ("A", "20230201", 2), ("A", "20230206", None)],
    PRICE_LIMITS: [
        ("A", "20230103", 11, 9),
        ("A", "20230103", 10, 9),
        ("B", "20230103", None, 20),
    ],
    INDEX_WEIGHTS: [
        ("MAIN.IX", "A", "20230102", 99),
        ("MAIN.IX", "A", "20230102", 1),
        ("MAIN.IX", "B", "20230102", 3),
    ],
    REBALANCE_WEIGHTS: [
        ("p", "2023-01-02", "A", 0.5),
        ("p", "2023-01-02", "B", 0.5),
        ("p", "2023-01-04", "A", 1.0),
        ("p", "2023-01-04", "A", 0.1),
        ("p", None, "A", 0.2),
    ],
}

# The portfolio buys 50 A and 25 B, then sells its B on January 5 to buy 50 more A. The index holds 25 A and 37.5 B.
PORTFOLIO_VALUES = [1000, 1100, 900, 1500, 600]
INDEX_VALUES = [1000, 1050, 950, 1125, 900]


def write_market_tables(output_dir, rows_by_table, late_rows=()):
    """Write all input tables, with sequence numbers in row order. Rows in `late_rows` get a later ingestion timestamp."""
    tables = {
        table.name: made_up.to_arrow_table(
            ", ".join(f"{name} {data_type}" for name, data_type in table.types.items()),
            [
                (*row, seq, datetime(2023, 12 if row in late_rows else 1, 1))
                for seq, row in enumerate(rows_by_table.get(table, []))
            ],
        )
        for table in INPUT_TABLES
    }
    return made_up.write_tables(tables, output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_market_tables(tmp_path_factory.mktemp("worked"), ROWS_BY_TABLE)


def test_raw_table_audit(spark, data_dir):
    assert collect_rows(
        quality.raw_table_audit(spark, data_dir).where(
            "field IN ('high', 'up_limit', 'down_limit')"
        )
    ) == [
        ("daily_bars", "high", 8, 8, 2, "2023-01-02", "2023-02-06", 8, 0, 0),
        ("price_limits", "down_limit", 3, 2, 2, "2023-01-03", "2023-01-03", 0, 0, 0),
        ("price_limits", "up_limit", 3, 2, 2, "2023-01-03", "2023-01-03", 1, 0, 1),
    ]


def test_validate_bars(spark, tmp_path):
    # Map (open, high, low, close) to the first applicable failure reason, or None for a valid bar.
    expected_reasons = {
        (0, 1, 2, None): "missing_close",
        (0, 1, 2, 3): "non_positive_price",
        (5, 1, 2, 3): "high_below_low",
        (2, 3, 1, 4): "outside_range",
        (2, None, 1, 4): None,
        (1, 3, 1, 3): None,
    }
    input_dir = write_market_tables(
        tmp_path,
        {DAILY_BARS: [("A", "20230102", *prices, 1) for prices in expected_reasons]},
    )
    assert collect_column(
        quality.validate_bars(spark, input_dir), "reason", "seq"
    ) == list(filter(None, expected_reasons.values()))


def test_check_rebalance_tables(spark, tmp_path):
    sunday_rows = [
        ("p", "2023-01-08", "a", 0.25),
        ("p", "2023-01-08", "B", float("nan")),
    ]
    input_dir = write_market_tables(
        tmp_path,
        {
            **ROWS_BY_TABLE,
            REBALANCE_WEIGHTS: ROWS_BY_TABLE[REBALANCE_WEIGHTS] + sunday_rows,
        },
    )
    assert collect_rows(quality.check_rebalance_tables(spark, input_dir)) == [
        ("p", None, 1, 1, 0, 0.2, False, 0, False),
        ("p", "2023-01-02", 2, 2, 0, 1, True, 0, True),
        ("p", "2023-01-04", 2, 1, 0, 1, True, 0, True),
        ("p", "2023-01-08", 2, 2, 1, 0.25, False, 1, False),
    ]


def test_suspension_spans(spark, tmp_path):
    later_bars = [("B", "20230206", 1, 1, 1, None, 1), ("B", "20230207", 1, 1, 1, 1, 1)]
    input_dir = write_market_tables(
        tmp_path, {DAILY_BARS: ROWS_BY_TABLE[DAILY_BARS] + later_bars}
    )
    assert collect_rows(market.suspension_spans(spark, input_dir)) == [
        ("B", "2023-01-05", "2023-02-06", 2, "2023-02-07")
    ]


def test_index_membership_spans(spark, tmp_path):
    snapshots = {"20230131": "AAB", "20230228": "AB", "20230331": "B", "20230428": "A"}
    rows = [
        ("X", symbol, day, None)
        for day, symbols in snapshots.items()
        for symbol in symbols
    ]
    assert collect_rows(
        market.index_membership_spans(
            spark, write_market_tables(tmp_path, {INDEX_WEIGHTS: rows})
        )
    ) == [
        ("X", "A", "2023-01-31", "2023-03-31", 2),
        ("X", "A", "2023-04-28", None, 1),
        ("X", "B", "2023-01-31", "2023-04-28", 3),
    ]


def test_turnover_and_costs(spark, data_dir):
    # The full 1000 is invested, then half is reallocated. After 1% costs, that rebalance trades a total of 990.
    terms = Terms(capital=1000, exposure=1, commission=0.004, slippage=0.006)
    expected = ("p", 2023, 2, 3, 1, 2, 1990, 0.004 * 1990, 0.006 * 1990)
    assert collect_rows(backtests.turnover_and_costs(spark, data_dir, terms=terms)) == [
        pytest.approx(expected)
    ]


def test_rebalance_risk(spark, data_dir):
    assert collect_rows(
        backtests.rebalance_risk(spark, data_dir, terms=ZERO_COST_TERMS)
    ) == [
        ("p", "2023-01-02", 1, 0, 0, 0),
        pytest.approx(
            ("p", "2023-01-04", 3, np.std([0, 0.2, -1 / 3]) * 252**0.5, 1 / 3, 1 / 3)
        ),
    ]


def test_position_history(spark, data_dir):
    assert collect_rows(
        backtests.position_history(spark, data_dir, terms=ZERO_COST_TERMS)
    ) == [
        ("p", "A", "2023-01-03", "2023-01-05", 50, 10, 10, 0),
        ("p", "A", "2023-01-05", None, 100, 10, 6, -400),
        ("p", "B", "2023-01-03", "2023-01-05", 25, 20, 20, 0),
    ]


def test_drawdown_episodes(spark, data_dir):
    assert collect_rows(
        backtests.drawdown_episodes(spark, data_dir, terms=ZERO_COST_TERMS)
    ) == [
        pytest.approx(
            ("p", "2023-01-04", "2023-01-05", 1, 1100, 900, 100 * 200 / 1100)
        ),
        pytest.approx(("p", "2023-02-06", None, 1, 1500, 600, 60)),
    ]


def test_untradable_trades(spark, data_dir):
    assert collect_rows(
        backtests.untradable_trades(spark, data_dir, terms=ZERO_COST_TERMS)
    ) == [
        ("p", "2023-01-03", "A", "buy", 500, "limit_up"),
        ("p", "2023-01-05", "B", "sell", 500, "no_bar"),
    ]


def test_index_backtest_and_excess_returns(spark, data_dir):
    index_df = backtests.backtest_indexes(spark, data_dir, terms=ZERO_COST_TERMS)
    assert collect_column(index_df, "value", "trade_date") == pytest.approx(
        INDEX_VALUES
    )

    returns, index_returns = (
        np.divide(values, [1000, *values[:-1]]) - 1
        for values in (PORTFOLIO_VALUES, INDEX_VALUES)
    )
    excess_return = 252 * (returns - index_returns).mean()
    tracking_error = 252**0.5 * (returns - index_returns).std()
    expected = (
        "p",
        excess_return,
        tracking_error,
        excess_return / tracking_error,
        np.cov(returns, index_returns, ddof=0)[0, 1] / index_returns.var(),
    )
    assert collect_rows(
        backtests.excess_over_index(spark, data_dir, terms=ZERO_COST_TERMS)
    ) == [pytest.approx(expected)]


def test_adjusted_returns(spark, data_dir):
    assert collect_rows(factors.adjusted_returns(spark, data_dir)) == [
        ("A", "2023-01-31", 15, -20, None),
        ("A", "2023-02-28", 12, None, -20),
        ("B", "2023-01-31", None, None, None),
    ]


def test_symbol_lookups_use_predicate_pushdown(spark, data_dir, with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    history_df = lookups.symbol_history(spark, data_dir, "B")
    holdings_df = lookups.symbol_holdings(spark, data_dir, "B", date(2023, 1, 2), "p")
    for lookup_df in (history_df, holdings_df):
        assert (
            "EqualTo(ts_code,B)"
            in lookup_df._jdf.queryExecution().executedPlan().toString()
        )
    assert collect_column(history_df, "close", "trade_date") == [20, 20, 20]
    assert collect_rows(holdings_df) == [("p", "2023-01-02", "B", 0.5)]
    default_holdings_df = lookups.symbol_holdings(spark, data_dir)
    assert collect_rows(default_holdings_df) == [
        ("p", "2023-01-02", "A", 0.5),
        ("p", "2023-01-04", "A", 1),
    ]
    assert lookups.symbol_history(spark, data_dir, "a").isEmpty()
    assert lookups.symbol_holdings(spark, data_dir, "A", portfolio_id="P").isEmpty()


def test_factor_return_correlation_matches_pandas(spark, small_dir):
    actual = (
        panel.factor_return_correlation(spark, small_dir)
        .toPandas()
        .set_index(["month_end", "factor"])
    )
    for month_end, month_pdf in list(
        panel.trim_warmup(spark, small_dir).toPandas().groupby("month_end")
    )[::12]:
        for factor in FEATURES:
            pairs = month_pdf[[factor, LABEL]].dropna()
            expected = (
                len(pairs),
                pairs.corr().iloc[0, 1],
                pairs.round(8).rank().corr().iloc[0, 1],
            )
            assert tuple(actual.loc[(month_end, factor)]) == pytest.approx(
                expected, abs=1e-9, nan_ok=True
            )
