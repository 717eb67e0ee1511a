"""Test exact and approximate summary statistics against NumPy."""

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.statistics import QUARTILES, SKETCH_ACCURACY, describe_panel
from factorloom.plans.market import valuation_quantiles_approx
from factorloom.plans.panel import describe_panel_approx


def assert_within_rank_tolerance(quantile, probability, values):
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), quantile, rtol=1e-12, atol=1e-12))
        + 1
    )
    assert np.abs(ranks - probability * len(values)).min() <= 0.001 * len(values) + 1


@pytest.mark.parametrize("n_rows", [1, 2, SKETCH_ACCURACY + 2, 12 * SKETCH_ACCURACY])
def test_quartiles_are_exact_for_any_row_count(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=n_rows),
            "skewed": rng.lognormal(0, 4, n_rows),
            "ascending": np.arange(n_rows, dtype=float),
            "tied": (np.arange(n_rows) >= n_rows / 2).astype(float),
            "half_zero": rng.normal(size=n_rows) * (rng.random(n_rows) < 0.5),
        }
    )
    for row in describe_panel(spark.createDataFrame(pdf), list(pdf)).collect():
        values = pdf[row.field]
        expected = [
            values.min(),
            *values.quantile(list(QUARTILES.values())),
            values.max(),
        ]
        assert [
            row.min_value,
            row.p25,
            row.p50,
            row.p75,
            row.max_value,
        ] == pytest.approx(expected, rel=1e-12)
        assert row.std == (pytest.approx(values.std()) if n_rows > 1 else None)
