"""Leading eigenvalues and eigenvectors of an integer scatter matrix, via its exact characteristic polynomial.

The O(n^3) steps run on executors: one Hessenberg reduction per prime and one LU factorization per eigenvalue.
The number of input vectors affects the cost only through the magnitude of the matrix entries.
"""

import decimal
from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import groupby, islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from factorloom.llm.polynomials import (
    characteristic_residues,
    solve_crt,
    find_positive_roots,
    select_primes,
)

# Root precision, inverse iteration shift and clustering tolerance, all relative to the eigenvalue. With these
# values, each iteration damps components outside the eigenvalue's cluster by a factor of 2 ** -32.
ROOT_PRECISION_BITS = 96
SHIFT = Fraction(1, 2**88)
EIGENVALUE_CLUSTER_TOLERANCE = Fraction(1, 2**56)
N_ITERATIONS = 3

# Inverse iteration uses this many decimal digits, plus the number of digits in the trace-to-eigenvalue ratio.
GUARD_DIGITS = 50

Solver = Callable[[np.ndarray], np.ndarray]


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, n_components: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to ``n_components`` positive eigenvalues, descending, and their orthonormal eigenvectors as columns.

    The matrix must be positive semidefinite and contain Python integers, so its rank is computed exactly. Each
    vector's largest-magnitude entry is positive. Repeated eigenvalues get a deterministic basis of their eigenspace.
    """
    broadcast_matrix = spark.sparkContext.broadcast(matrix)
    primes = select_primes(matrix)
    polynomial = solve_crt(
        _parallel_map(spark, characteristic_residues, broadcast_matrix, primes), primes
    )
    eigenvalues = list(
        islice(find_positive_roots(polynomial, ROOT_PRECISION_BITS), n_components)
    )
    eigenvectors = [
        vector
        for basis in _parallel_map(
            spark, null_vectors, broadcast_matrix, _cluster_eigenvalues(eigenvalues)
        )
        for vector in basis
    ]
    broadcast_matrix.destroy()
    return eigenvalues, np.array(eigenvectors).reshape(len(eigenvalues), len(matrix)).T


def null_vectors(matrix: np.ndarray, twins: Sequence[Fraction]) -> list[np.ndarray]:
    """Compute a unit eigenvector for each eigenvalue in the cluster ``twins`` using inverse iteration.

    Inverse iteration cannot separate clustered eigenvalues, so each vector is orthogonalized against the previous ones.
    """
    precision = GUARD_DIGITS + int(matrix.trace() / twins[-1]).bit_length() // 3
    rng, eigenvectors = np.random.default_rng(0), []
    with decimal.localcontext(decimal.Context(prec=precision)):
        for eigenvalue, occurrences in groupby(twins):
            shift = eigenvalue * (1 + SHIFT)
            shifted = _to_decimal_array(matrix)
            shifted[np.diag_indices(len(matrix))] -= (
                Decimal(shift.numerator) / shift.denominator
            )
            solve = _lu_factorize(shifted)
            for _ in occurrences:
                eigenvectors.append(
                    _run_inverse_iteration(
                        solve,
                        _to_decimal_array(rng.normal(size=len(matrix))),
                        eigenvectors,
                    )
                )
    float_vectors = (vector.astype(float) for vector in eigenvectors)
    return [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in float_vectors
    ]


def _parallel_map(
    spark: SparkSession, func: Callable, matrix: Broadcast, items: list
) -> list:
    n_partitions = max(1, min(len(items), spark.sparkContext.defaultParallelism))
    return (
        spark.sparkContext.parallelize(items, n_partitions)
        .map(lambda item: func(matrix.value, item))
        .collect()
    )


def _cluster_eigenvalues(eigenvalues: Sequence[Fraction]) -> list[list[Fraction]]:
    """Split descending eigenvalues into clusters at relative gaps larger than ``EIGENVALUE_CLUSTER_TOLERANCE``."""
    clusters: list[list[Fraction]] = []
    for eigenvalue in eigenvalues:
        if (
            not clusters
            or clusters[-1][-1] - eigenvalue > EIGENVALUE_CLUSTER_TOLERANCE * eigenvalue
        ):
            clusters.append([])
        clusters[-1].append(eigenvalue)
    return clusters


def _to_decimal_array(values: np.ndarray) -> np.ndarray:
    return np.array([Decimal(value) for value in values.ravel().tolist()]).reshape(
        values.shape
    )


def _lu_factorize(matrix: np.ndarray) -> Solver:
    """LU-factorize the matrix in place with partial pivoting and return a solver for any right-hand side."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix) - 1):
        swap = [k, k + np.abs(matrix[k:, k]).argmax()]
        trailing = slice(k + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[trailing, k] /= matrix[k, k]
        matrix[trailing, trailing] -= np.outer(matrix[trailing, k], matrix[k, trailing])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for row in range(len(matrix)):
            solution[row] -= matrix[row, :row] @ solution[:row]
        for row in reversed(range(len(matrix))):
            solution[row] = (
                solution[row] - matrix[row, row + 1 :] @ solution[row + 1 :]
            ) / matrix[row, row]
        return solution

    return solve


def _run_inverse_iteration(
    solve: Solver, vector: np.ndarray, basis: Sequence[np.ndarray]
) -> np.ndarray:
    for _ in range(N_ITERATIONS):
        vector = solve(vector)
        for basis_vector in basis:
            vector = vector - basis_vector * (vector @ basis_vector)
        vector = vector / (vector @ vector).sqrt()
    return vector
