"""Tests for resampling daily and quarterly data to month-end frequency."""

import pytest
from pyspark.errors import PySparkException
from factorloom.operators.resample import (
    announced_to_monthly,
    daily_to_monthly,
    quarterly_to_monthly,
)
from tests.comparing import collect_column, collect_rows

DAILY_SCHEMA = "ts_code STRING, trade_date DATE, close DOUBLE, pe DOUBLE, seq BIGINT"


def test_takes_last_non_null_value_per_column_and_forward_fills_missing_months(frame):
    daily_df = frame(
        DAILY_SCHEMA,
        ("A", "2023-01-30", 10, 5, 9),
        ("A", "2023-01-31", 11, None, 2),
        ("A", "2023-01-31", 99, None, -1),
        ("A", "2023-03-15", 0, None, 3),
        ("B", "2023-02-01", None, None, 4),
    )
    assert collect_rows(daily_to_monthly(daily_df, ["close", "pe"])) == [
        ("A", "2023-01-31", 11, 5),
        ("A", "2023-02-28", 11, 5),
        ("A", "2023-03-31", 0, 5),
        ("B", "2023-02-28", None, None),
    ]


def test_trade_date_takes_precedence_over_seq(frame):
    max_seq = 2**57 - 1
    daily_df = frame(
        DAILY_SCHEMA,
        ("A", "2023-01-30", 1, 1, max_seq),
        ("A", "2023-01-31", 2, 2, -max_seq),
    )
    assert collect_column(daily_to_monthly(daily_df, ["close"]), "close") == [2]
    with pytest.raises(PySparkException, match="Not a row number"):
        daily_to_monthly(
            frame(DAILY_SCHEMA, ("A", "2023-01-30", 1, 1, max_seq + 1)), ["close"]
        ).collect()


def test_last_quarterly_report_is_forward_filled_for_two_months(frame):
    reports_df = frame(
        "ts_code STRING, end_date DATE, revenue DOUBLE, seq BIGINT",
        ("A", "2023-06-30", 1, 5),
        ("A", "2023-09-30", 2, 0),
        ("A", "2023-09-30", 3, 1),
        ("A", "2023-09-30", None, 2),
    )
    monthly_rows = collect_rows(
        quarterly_to_monthly(reports_df, ["revenue"]), "month_end", "revenue"
    )
    assert [revenue for _, revenue in monthly_rows] == [1, 1, 1, 3, 3, 3]
    assert [month_end for month_end, _ in monthly_rows[-2:]] == [
        "2023-10-31",
        "2023-11-30",
    ]


def test_restatement_does_not_override_newer_period(frame):
    reports_df = frame(
        "ts_code STRING, ann_date DATE, end_date DATE, revenue DOUBLE, seq BIGINT",
        ("A", "2023-04-20", "2023-03-31", 1, 9),
        ("A", "2023-05-20", "2023-03-31", 2, 1),
        ("A", "2023-07-20", "2023-06-30", 3, 2),
        ("A", "2023-08-20", "2023-03-31", 4, 3),
        ("A", None, "2023-09-30", 5, 4),
    )
    monthly_df = announced_to_monthly(reports_df, ["revenue"])
    assert collect_column(monthly_df, "revenue", "month_end") == [1, 2, 2, 3, 3, 3, 3]
