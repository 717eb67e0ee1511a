"""Aggregate expressions that select one version of a value. All support partial aggregation before the shuffle."""

from collections.abc import Sequence

_SEQ_BITS = 58


def last_non_null(value: str, order_by: str) -> str:
    """Return SQL for the last non-null value ordered by ``order_by``, or null if the group has none."""
    return f"max_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def field_version_exprs(fields: Sequence[str], order_by: str) -> dict[str, str]:
    """Return a ``<field>_version`` expression per field: the ``order_by`` value, or null if the field is null."""
    return {
        f"{field}_version": f"IF({field} IS NULL, NULL, {order_by})" for field in fields
    }


def last_non_null_with_versions(fields: Sequence[str]) -> dict[str, str]:
    """Return the equivalent of ``last_non_null`` for each field, ordered by its ``field_version_exprs`` column.

    The version columns are retained so that the results can be re-aggregated.
    """
    value_exprs = {field: f"max_by({field}, {field}_version)" for field in fields}
    return {
        **value_exprs,
        **{f"{field}_version": f"max({field}_version)" for field in fields},
    }


def month_order_key(day: str, seq: str = "seq") -> str:
    """Return SQL for a 64-bit sort key that orders a month's rows by day, then by the loader's row number.

    Ordering by a struct would replace the hash aggregation with a sort of all raw rows, which takes
    three times as long. The job fails if a row number is too large to pack into 64 bits with the day.
    """
    limit = 2 ** (_SEQ_BITS - 1)
    return (
        f"IF({seq} >= {limit} OR {seq} <= -{limit},"
        f" raise_error(concat('Not a row number: ', {seq})),"
        f" shiftleft(bigint(day({day})), {_SEQ_BITS}) + {seq})"
    )
