"""Test polynomials, root finding and PCA whitening against reference implementations. All vectors are synthetic."""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import queries
from factorloom.llm.polynomials import (
    characteristic_residues,
    solve_crt,
    find_positive_roots,
    select_primes,
)
from factorloom.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.made_up import CONFLICTING_COLUMNS

UNIT_SCALE_GRID = QuantizationGrid(scale=1)
INVALID_VECTORS = [
    None,
    [],
    [1, None, 2],
    [1, np.nan, 2],
    [np.inf, 1, 2],
    [1, 2, -np.inf],
    [1e300, 1, 2],
    [1, 2],
]


def embeddings(spark, vectors, n_partitions=3):
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(
            [None if v is None else list(v) for v in vectors], pa.list_(pa.float64())
        ),
        **{
            name: pa.nulls(len(vectors), pa.string())
            for name in (*CONFLICTING_COLUMNS, "whitened", "length")
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def collect_whitened_matrix(df, model):
    return np.array([row.whitened for row in sorted(whiten(df, model).collect())])


def compute_characteristic_polynomial(matrix):
    """Return the characteristic polynomial's coefficients using the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], 0 * matrix
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[0] * np.eye(len(matrix), dtype=object)
        )
        coefficients.insert(0, -product.trace() // step)
    return coefficients


@settings(deadline=None)
@given(
    st.integers(1, 7),
    st.lists(st.sampled_from([0, 0, 0, 1, -1, 7, 2**26 - 5, -(10**20)]), min_size=35),
)
def test_crt_recovers_exact_characteristic_polynomial(order, entries):
    points = np.array(entries[: 5 * order], object).reshape(5, order)
    matrix = points.T @ points
    primes = select_primes(matrix)
    residues = [characteristic_residues(matrix, prime) for prime in primes]
    assert solve_crt(residues, primes) == compute_characteristic_polynomial(matrix)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 64, 10**25, 10**25 + 1]), max_size=8))
def test_roots_are_returned_in_descending_order_with_multiplicity(roots):
    polynomial = reduce(
        np.convolve,
        (np.array([-root, 1], object) for root in roots),
        np.ones(1, object),
    ).tolist()
    assert list(find_positive_roots(polynomial, 96)) == sorted(
        filter(None, roots), reverse=True
    )


def test_tiny_irrational_root_has_full_relative_precision():
    large_root, small_root = find_positive_roots([1, -(10**30), 1], 96)
    assert abs(large_root * small_root - 1) < Fraction(1, 2**94)


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64) + 10**6
    )
    centred = points - points.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., :-33:-1] for part in np.linalg.eigh(centred.T @ centred / len(points))
    )

    result = (
        queries.whitened_embeddings(spark, tiny_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(points), 32)
        for name in result.column_names
    }
    expected = centred @ eigenvectors / np.sqrt(eigenvalues)
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-8
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues / centred.var(axis=0).sum(), rel=1e-12
    )
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (
        actual["deviation"].T
        == np.square(len(points) * points - points.sum(axis=0)).sum(axis=1)
    ).all()
    assert (actual["n"] == len(points)).all() and (
        actual["identity_error"] < 1e-12
    ).all()


def test_fit_is_bit_identical_regardless_of_invalid_vectors_partitioning_and_offset(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(20_000, 3)) @ [
        [1, 2, 0],
        [0, 1e4, 1],
        [0, 0, 1],
    ]
    baseline = fit_whitening(embeddings(spark, vectors, 1))
    df = embeddings(spark, [*vectors, *INVALID_VECTORS], 7)
    shifted = fit_whitening(df, grid=QuantizationGrid(offset=-(2**59)))
    assert np.array_equal(baseline.components, shifted.components) and np.array_equal(
        baseline.variances, shifted.variances
    )
    assert whiten(df, shifted).count() == shifted.n == len(vectors)


def test_repeated_eigenvalues_yield_orthonormal_components(spark):
    df = embeddings(spark, 2 * [*np.diag([3, 3, 3, 1, 1]), *-np.diag([3, 3, 3, 1, 1])])
    model = fit_whitening(df, 4, UNIT_SCALE_GRID)
    assert model.variances == pytest.approx([1.8, 1.8, 1.8, 0.2])
    assert np.cov(collect_whitened_matrix(df, model).T, bias=True) == pytest.approx(
        np.eye(4), abs=1e-14
    )


def test_keeps_low_variance_component_and_drops_zero_variance_components(spark):
    strong_signal, weak_signal = np.random.default_rng(1).integers(-5, 5, (2, 200))
    df = embeddings(
        spark,
        np.column_stack(
            [
                10**9 * strong_signal + weak_signal,
                10**9 * strong_signal,
                weak_signal,
                0 * weak_signal + 8,
            ]
        ),
    )
    model = fit_whitening(df, grid=UNIT_SCALE_GRID)
    assert len(model.variances) == 2 and model.explained[1] < 1e-17
    assert identity_error(whiten(df, model)) < 1e-6


def test_identity_error_uses_input_rows_not_training_rows(spark):
    model = fit_whitening(embeddings(spark, [[-1], [1]]), grid=UNIT_SCALE_GRID)
    assert identity_error(
        whiten(embeddings(spark, [[4], [10]]), model)
    ) == pytest.approx(8)


def test_deviation_is_exact_or_null_on_overflow(spark):
    model = fit_whitening(embeddings(spark, [[-1], [1]]), grid=UNIT_SCALE_GRID)
    df = embeddings(spark, [[1_518_500_249], [1_518_500_250], [2**40]]).replace(
        0, None, "vec_id"
    )
    deviations = dict(whiten(df, model).select("vec_id", "deviation").collect())
    assert deviations == {None: 3_037_000_498**2, 1: None, 2: None}


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:-1], [[1, 2]], 3 * [[1, 2]]])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).select("vec_id", "embedding").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
