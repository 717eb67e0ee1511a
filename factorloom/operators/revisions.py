"""Field-level diffs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.expressions import array_of
from factorloom.functions.numbers import double
from factorloom.operators.scaling import field_name_expr

# Relative tolerance for numeric equality; acts as an absolute tolerance for magnitudes below 1.
TOLERANCE = 1e-9


def diff_field_values(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the old and new value of each changed numeric field, one row per key and field.

    ``change`` is ``filled``, ``emptied`` or ``revised``. Both tables must be unique by key, and keys present in
    only one are ignored. Whole rows are joined first, so only those that differ are unpivoted.
    """
    values_expr = array_of(f"double({field})" for field in fields)
    joined_df = old_df.selectExpr(*keys, f"{values_expr} AS old").join(
        new_df.selectExpr(*keys, f"{values_expr} AS new"), list(keys)
    )
    exploded_df = joined_df.filter("old != new").selectExpr(
        *keys, "new", "posexplode(old) AS (position, old_value)"
    )
    magnitude_expr = "greatest(1D, abs(old_value), abs(new_value))"
    change_expr = f"""CASE
        WHEN old_value <=> new_value THEN NULL
        WHEN old_value IS NULL THEN 'filled'
        WHEN new_value IS NULL THEN 'emptied'
        WHEN abs(old_value - new_value) > {double(TOLERANCE)} * {magnitude_expr} THEN 'revised'
    END"""
    field_values_df = exploded_df.selectExpr(
        *keys,
        f"{field_name_expr(fields)} AS field",
        "old_value",
        "new[position] AS new_value",
    )
    return field_values_df.selectExpr("*", f"{change_expr} AS change").filter(
        "change IS NOT NULL"
    )
