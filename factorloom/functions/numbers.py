"""Numeric expressions. A missing or undefined number is always null, never NaN or infinite."""

from collections.abc import Sequence


def double(value: float | None) -> str:
    """Build a double literal. A bare ``0.95`` would be a decimal in Spark SQL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def int_array(values: Sequence[int]) -> str:
    """Build an integer array literal that stays a single plan node regardless of its length."""
    if not values:
        return "CAST(array() AS ARRAY<INT>)"
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<INT>)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and positive or negative infinity with null."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def zero_below(value: str, tolerance: float) -> str:
    """Replace magnitudes below ``tolerance`` with exactly 0 to remove floating-point noise."""
    return f"IF(abs({value}) < {double(tolerance)}, 0D, {value})"


def percent_change(old: str, new: str) -> str:
    """Compute the percent change from ``old`` to ``new``, or null if ``old`` is 0."""
    return f"try_divide(100 * ({new} - {old}), {old})"


def z_score(value: str, mean: str, scale: str) -> str:
    """Standardize a value. Nulls are imputed with the mean and score 0. A scale of 0 also gives 0.

    The result is null if the mean is null.
    """
    return (
        f"IF({mean} IS NULL, NULL, coalesce(try_divide({value} - {mean}, {scale}), 0D))"
    )


def clamp_correlation(value: str) -> str:
    """Clamp a correlation to [-1, 1] to guard against floating-point error."""
    return f"IF(abs({value}) > 1, signum({value}), {value})"
