"""Exact characteristic polynomials of integer matrices, and root finding for real-rooted polynomials.

A polynomial is represented as a list of coefficients in ascending order of degree.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from math import isqrt, prod

import numpy as np

# With primes below PRIME_LIMIT and matrix order up to MAX_ORDER, dot products of residues fit in 63 bits.
PRIME_LIMIT = 2**26
MAX_ORDER = 2**11


def select_primes(matrix: np.ndarray) -> list[int]:
    """Return enough primes to reconstruct a positive semidefinite matrix's characteristic polynomial from residues.

    The absolute values of the coefficients sum to the product of (1 + eigenvalue) over all eigenvalues, which is
    det(matrix + I). By Hadamard's inequality, this is at most the product of the diagonal of matrix + I.
    """
    bound = 2 * prod(1 + int(entry) for entry in matrix.diagonal())
    primes = []
    modulus = 1
    candidates = iter(range(PRIME_LIMIT - 1, 0, -2))
    divisors = np.arange(3, isqrt(PRIME_LIMIT) + 1, 2)
    while modulus <= bound:
        primes.append(
            next(candidate for candidate in candidates if (candidate % divisors).all())
        )
        modulus *= primes[-1]
    return primes


def characteristic_residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute det(tI - matrix) modulo ``prime`` by recurrence over the leading submatrices of a Hessenberg form."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    order = len(matrix)
    leading_polys = np.zeros((order + 1, order + 1), np.int64)
    leading_polys[0, 0] = 1
    subdiagonal_products = np.ones(order, np.int64)
    for k in range(order):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = subdiagonal_products[: k + 1] * hessenberg[: k + 1, k] % prime
        leading_polys[k + 1] = (
            np.roll(leading_polys[k], 1) - weights @ leading_polys[: k + 1]
        ) % prime
    return leading_polys[order]


def solve_crt(residues: Sequence[Sequence[int]], primes: Sequence[int]) -> list[int]:
    """Return the integers closest to zero with these residues (one row per prime), by the Chinese remainder theorem."""
    modulus = prod(primes)
    crt_basis = [
        modulus // prime * pow(modulus // prime, -1, prime) for prime in primes
    ]
    combined = (
        sum(int(residue) * basis for residue, basis in zip(column, crt_basis))
        for column in zip(*residues)
    )
    return [(value + modulus // 2) % modulus - modulus // 2 for value in combined]


def find_positive_roots(
    polynomial: Sequence[int], precision_bits: int
) -> Iterator[Fraction]:
    """Yield the positive roots in descending order, with multiplicity, to a relative error below ``2 ** -precision_bits``.

    The polynomial must be monic with real, non-negative roots. Intervals are bisected until each isolates one
    root, or is narrow enough for its roots to be treated as equal.
    """
    sum_of_roots = -polynomial[-2] if len(polynomial) > 1 else 0
    # Each entry is a half-open interval (low, high], followed by the number of roots above each endpoint.
    intervals = [
        (
            Fraction(0),
            Fraction(2 ** sum_of_roots.bit_length()),
            _count_roots_above(polynomial, Fraction(0)),
            0,
        )
    ]
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        if n_above_low == n_above_high or (high - low) * 2**precision_bits <= low:
            yield from (n_above_low - n_above_high) * [high]
            continue
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above_mid = _count_roots_above(polynomial, mid)
        else:
            # The sign flips at every root, so the sign at the midpoint shows which half contains an isolated root.
            n_above_mid = n_above_high + (
                _evaluate_scaled(polynomial, mid) * (-1) ** n_above_high < 0
            )
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, using similarity transforms to preserve the characteristic polynomial."""
    for pivot in range(1, len(matrix) - 1):
        nonzero_rows = pivot + np.flatnonzero(matrix[pivot:, pivot - 1])
        if not len(nonzero_rows):
            continue
        swap_indices = [pivot, nonzero_rows[0]]
        matrix[swap_indices] = matrix[swap_indices[::-1]]
        matrix[:, swap_indices] = matrix[:, swap_indices[::-1]]

        below_pivot = slice(pivot + 1, None)
        active_cols = slice(pivot - 1, None)
        factors = (
            matrix[below_pivot, pivot - 1]
            * pow(int(matrix[pivot, pivot - 1]), -1, prime)
            % prime
        )
        matrix[below_pivot, active_cols] = (
            matrix[below_pivot, active_cols]
            - np.outer(factors, matrix[pivot, active_cols])
        ) % prime
        matrix[:, pivot] = (matrix[:, pivot] + matrix[:, below_pivot] @ factors) % prime
    return matrix


def _scale_roots(polynomial: Sequence[int], point: Fraction) -> list[int]:
    """Multiply all roots by the point's denominator (a power of 2), returning coefficients from highest degree down."""
    shift = point.denominator.bit_length() - 1
    return [
        coefficient << shift * i for i, coefficient in enumerate(reversed(polynomial))
    ]


def _evaluate_scaled(polynomial: Sequence[int], point: Fraction) -> int:
    value, numerator = 0, point.numerator
    for coefficient in _scale_roots(polynomial, point):
        value = value * numerator + coefficient
    return value


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above ``point`` with a Taylor shift and Descartes' rule of signs, which is exact if all roots are real."""
    shifted = _scale_roots(polynomial, point)
    numerator = point.numerator
    for stop in range(len(shifted), 1, -1):
        for i in range(1, stop):
            shifted[i] += numerator * shifted[i - 1]
    return sum(
        sign != next_sign
        for sign, next_sign in pairwise(value > 0 for value in shifted if value)
    )
