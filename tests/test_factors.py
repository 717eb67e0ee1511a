"""Test technical and fundamental factors against hand-computed examples."""

from datetime import date

import pytest

from factorloom.operators import technical
from factorloom.operators.panel import time_split, trim_warmup
from tests.comparing import collect_column


def test_time_split_train_end_date_is_inclusive(frame):
    df = frame("trade_date DATE", *((f"2023-01-0{day}",) for day in (1, 2, 4, 5, 7, 8)))
    split_df = time_split(df, date(2023, 1, 2), date(2023, 1, 4), date(2023, 1, 7))
    assert collect_column(split_df, "split", "trade_date") == [
        "train",
        "train",
        "test",
        "test",
    ]
