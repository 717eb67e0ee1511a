"""Tests for date parsing, trading calendars and as-of joins."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from factorloom.operators.calendar import Calendar, snap_to_market_trading_day
from factorloom.operators.rows import (
    filter_date_range,
    parse_dates,
    filter_by_key,
    sort_by_date,
    union_panels,
)
from tests.comparing import collect_column, collect_rows


def test_parses_dates_from_strings_and_integers(frame):
    df = frame(
        "a STRING, b INT, c STRING",
        ("20240229", 20231231, "2023-01-05"),
        (None, None, None),
    )
    parsed_df = parse_dates(parse_dates(df, "a", "b"), "c", pattern="yyyy-MM-dd")
    assert collect_rows(parsed_df) == [
        (None, None, None),
        ("2024-02-29", "2023-12-31", "2023-01-05"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "text", ["20230229", "20231301", "2023-1-5", "2023015", " 2230105", "2230105 ", ""]
)
def test_malformed_dates_raise_regardless_of_ansi_mode(
    frame, with_settings, ansi, text
):
    with_settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException):
        parse_dates(frame("day STRING", (text,)), "day").collect()


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(offsets=st.sets(st.integers(0, 40)))
def test_calendar_lookups_match_linear_search(spark, offsets):
    start = date(2023, 12, 20)
    days = tuple(start + timedelta(offset) for offset in sorted(offsets))
    calendar = Calendar(days)
    dates_df = spark.range(-3, 45, 1, 1).selectExpr(
        f"date_add(DATE'{start}', int(nullif(id, 44))) AS d"
    )
    result_df = dates_df.selectExpr(
        "d",
        calendar.number("d"),
        calendar.day(calendar.number("d")),
        calendar.on_or_before("d"),
    )
    for lookup_date, day_index, day, latest_day in result_df.collect():
        assert (day_index, day) == (
            (days.index(lookup_date), lookup_date)
            if lookup_date in days
            else (None, None)
        )
        assert latest_day == max(
            (d for d in days if lookup_date and d <= lookup_date), default=None
        )


def test_snap_to_market_trading_day_is_idempotent(frame):
    calendar = Calendar((date(2023, 1, 6), date(2023, 1, 9)))
    df = frame(
        "trade_date DATE", ("2023-01-05",), ("2023-01-08",), ("2024-01-01",), (None,)
    )
    snapped_df = snap_to_market_trading_day(df, calendar)
    assert collect_rows(snapped_df) == [
        (None,),
        (None,),
        ("2023-01-06",),
        ("2023-01-09",),
    ]
    assert collect_rows(
        snap_to_market_trading_day(snapped_df, calendar)
    ) == collect_rows(snapped_df)


def test_union_sort_and_filter_panels(frame):
    first_df = frame(
        "ts_code STRING, trade_date DATE", ("B", "2023-01-02"), ("A", "2023-01-03")
    )
    second_df = frame("x INT, trade_date DATE, ts_code STRING", (5, "2023-01-02", "A"))
    union_df = union_panels(first_df, second_df, second_df)
    assert [row.ts_code for row in sort_by_date(union_df).collect()] == [
        "A",
        "A",
        "B",
        "A",
    ]
    assert filter_by_key(union_df, symbol="A").count() == 3
    assert collect_column(filter_by_key(union_df, "A", date(2023, 1, 2)), "x") == [5, 5]
    assert collect_column(filter_date_range(union_df, date(2023, 1, 3), None), "x") == [
        None
    ]


def test_lookup_expression_size_scales_with_day_count_not_date_range(frame):
    days = (date(1900, 1, 1), date(2023, 1, 3), date(2023, 1, 6), date(9999, 12, 31))
    calendar = Calendar(days)
    lookup_exprs = (calendar.number("day"), calendar.on_or_before("day"))
    assert max(map(len, lookup_exprs)) < 1000

    lookup_dates = [
        date(1899, 12, 31),
        date(1950, 1, 1),
        date(2023, 1, 4),
        date(2023, 1, 7),
        date(5000, 1, 1),
        *days,
    ]
    actual = (
        frame("day DATE", (None,), *zip(lookup_dates))
        .selectExpr(*lookup_exprs)
        .collect()
    )
    expected = [
        (
            days.index(x) if x in days else None,
            max((d for d in days if d <= x), default=None),
        )
        for x in lookup_dates
    ]
    assert actual == [(None, None), *expected]
