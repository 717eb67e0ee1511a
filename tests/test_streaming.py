"""Test that streaming results are independent of row order, micro-batch boundaries and restarts."""

import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from factorloom.streaming.backtests import stream_backtests
from factorloom.streaming.bars import (
    stream_latest_signals,
    stream_month_end_bars,
    stream_price_feed,
)
from factorloom.streaming.statements import stream_statement_versions

INPUT_TABLES_BY_STREAM = {
    stream_price_feed: ["daily_bars"],
    stream_month_end_bars: ["daily_bars"],
    stream_latest_signals: ["daily_bars"],
    stream_statement_versions: ["income_statements", "balance_sheets"],
    stream_backtests: ["rebalance_weights"],
}


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "daily_bars.parquet").mkdir()
    assert stream_latest_signals(spark, str(tmp_path)).isEmpty()
