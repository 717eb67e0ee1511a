"""Row selection, train/test splitting and feature assembly for the modelling panel."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.columns import FEATURES, LABEL
from factorloom.functions.dates import date_literal
from factorloom.functions.expressions import array_of, with_columns
from factorloom.operators.resample import MONTHS
from factorloom.operators.rows import drop_missing_close, filter_date_range
from factorloom.operators.technical import VOLATILITY_PERIODS
from factorloom.settings import Study

# The longest lookback window of any factor.
WARMUP_MONTHS = VOLATILITY_PERIODS


def trim_warmup(
    factors_df: DataFrame, head: int = WARMUP_MONTHS, tail: int = 1
) -> DataFrame:
    """Drop each symbol's first ``head`` rows (incomplete factors) and last ``tail`` rows (no label)."""
    numbered_df = with_columns(
        factors_df,
        _row=f"row_number() {MONTHS.ordered}",
        _rows=f"count(*) {MONTHS.whole}",
    )
    return numbered_df.filter(f"_row > {head} AND _row <= _rows - {tail}").drop(
        "_row", "_rows"
    )


def select_study_rows(factors_df: DataFrame, study: Study) -> DataFrame:
    """Return the unscaled panel: trimmed rows with a non-null close and a trade date in the study period."""
    valid_df = drop_missing_close(trim_warmup(factors_df))
    return filter_date_range(valid_df, study.train_start, study.test_end)


def select_latest_month(factors_df: DataFrame) -> DataFrame:
    """Return the latest month's rows, excluding symbols still in warm-up. These rows have no label yet."""
    latest_month = factors_df.selectExpr("max(month_end)").scalar()
    trimmed_df = trim_warmup(factors_df, tail=0)
    return trimmed_df.filter(trimmed_df["month_end"] == latest_month)


def time_split(
    panel_df: DataFrame, start: date, train_end: date, end: date
) -> DataFrame:
    """Filter to the date range and set ``split`` to 'train' through ``train_end`` and 'test' after it."""
    split_expr = f"IF(trade_date <= {date_literal(train_end)}, 'train', 'test')"
    return with_columns(filter_date_range(panel_df, start, end), split=split_expr)


def feature_matrix(scaled_df: DataFrame, *keys: str) -> DataFrame:
    """Select the keys, the ``features`` array and the ``label``. All-null columns are filled with 0."""
    features_expr = array_of(f"coalesce({feature}, 0D)" for feature in FEATURES)
    return scaled_df.selectExpr(
        *keys, f"{features_expr} AS features", f"coalesce({LABEL}, 0D) AS label"
    )
