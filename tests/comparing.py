"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.sources.catalog import (
    EXTRACTS,
    INDEX_WEIGHTS,
    MODEL_SCORES,
    REBALANCE_WEIGHTS,
)

INPUT_TABLES = (*EXTRACTS, INDEX_WEIGHTS, MODEL_SCORES, REBALANCE_WEIGHTS)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET enable_progress_bar = false")
        for table in INPUT_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
                )
        return conn.sql(query).to_arrow_table()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with dates as ISO strings."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        selected_df.collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column of a small DataFrame, sorted by the ``order_by`` columns."""
    return [row[-1] for row in collect_rows(df, *order_by, column)]


def _is_numeric(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)


def _type_names(table: pa.Table) -> list[str]:
    dtypes = table.schema.types
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [field.name for field in table.schema if not _is_numeric(field.type)]
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not _is_numeric(actual_col.type):
            assert actual_col.equals(expected_col), name
            continue
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(expected_col.is_null()), f"nulls of {name}"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        assert np.isfinite(actual_col).all(), name
        # A difference of large values inherits their rounding error, so scale atol by the column's median magnitude.
        scale = max(1.0, np.median(np.abs(expected_col))) if len(expected_col) else 1.0
        np.testing.assert_allclose(
            actual_col, expected_col, rtol=1e-9, atol=1e-10 * scale, err_msg=name
        )
