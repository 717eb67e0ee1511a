"""Tests for mean imputation and standardization: pooled, per group and per fold."""

import numpy as np
import pytest
from factorloom.operators.scaling import impute_mean, standardize, standardize_within
from tests.comparing import collect_column, collect_rows

FIELDS = ("varying", "constant", "empty")


@pytest.fixture
def rows(frame):
    schema = (
        "ts_code STRING, month_end DATE, varying DOUBLE, constant DOUBLE, empty DOUBLE"
    )
    month_end = "2023-01-31"
    return frame(
        schema,
        ("A", month_end, 1, 0.1, None),
        ("B", month_end, None, 0.1, None),
        ("C", month_end, 3, 0.1, None),
    )


def test_imputes_nulls_with_column_mean(rows):
    assert collect_rows(impute_mean(rows, FIELDS), "varying", "empty") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_standardize_uses_population_stddev_of_imputed_column(rows):
    z_score = pytest.approx(1.5**0.5)
    for scaled_df in (
        standardize(rows, FIELDS),
        standardize_within(rows, "month_end", FIELDS),
    ):
        assert collect_rows(scaled_df, *FIELDS)[1:] == [
            (0, 0, None),
            (z_score, 0, None),
        ]


def test_standardize_fits_only_on_rows_matching_filter(rows):
    assert collect_column(
        standardize(rows, FIELDS, fit_on="ts_code < 'C'"), "varying"
    ) == [0, 0, 0]
    assert collect_column(standardize(rows, FIELDS, fit_on="false"), "varying") == 3 * [
        None
    ]
