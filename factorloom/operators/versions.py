"""Deduplicate the repeated and corrected rows produced by overlapping downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.expressions import alias_exprs

DAY_KEY = ("ts_code", "trade_date")


def latest_versions(
    rows: DataFrame, keys: Sequence[str] = DAY_KEY, order: str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``order``, including its nulls.

    Rows that tie on ``order`` must be exact duplicates. This uses an aggregation rather than a ranking
    window, so partial aggregation combines any number of versions of a key before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order, "max_by")


def keep_earliest_versions(
    rows: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the lowest ``order``, including its nulls."""
    return _deduplicate_by_key(rows, keys, order, "min_by")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: str, agg_func: str
) -> DataFrame:
    agg_exprs = {
        col_name: f"{agg_func}({col_name}, {order})"
        for col_name in rows.columns
        if col_name not in keys
    }
    return rows.groupBy(*keys).agg(*alias_exprs(**agg_exprs))
