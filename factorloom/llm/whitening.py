"""PCA whitening of embeddings, based on a covariance matrix computed without rounding error.

Values are quantized to an integer grid, and tasks sum their products exactly. As a result, the fit is bit-identical
for any partitioning, a large common offset causes no loss of precision, and zero variance can be distinguished
from very small variance. Tasks emit only the sums; ``spectrum`` computes the principal components from them.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from factorloom.llm.corpus import broadcast_with_code
from factorloom.llm.polynomials import MAX_ORDER
from factorloom.llm.spectrum import leading_eigenpairs

# Products of numbers with this many bits, summed over this many rows, are exact in double precision.
_LIMB_BITS = 20
_MAX_EXACT_ROWS = 2**13

# Each task emits every sum as three digits of this many bits, which Spark aggregates as decimals.
_DIGIT_BITS = 62
_DIGIT_COLUMNS = ("low", "middle", "high")

_MAX_GRID_VALUE = 2**60


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value c to the integer ``floor(scale * c) + offset``."""

    scale: float = 64.0
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.scale < np.inf or abs(self.offset) > _MAX_GRID_VALUE:
            raise ValueError(
                "The scale must be positive, and the offset at most 2 ** 60 in size"
            )

    def usable(self, embeddings: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Filter to rows whose vector is non-empty and contains only numbers within the grid's range."""
        limit = _MAX_GRID_VALUE / self.scale
        # NaN sorts above all numbers. array_contains returns null if the value is absent and the array has nulls.
        in_range = (F.array_min("embedding") > -limit) & (
            F.array_max("embedding") < limit
        )
        return embeddings.filter(
            in_range & ~F.array_contains("embedding", limit)
        ).select(*passthrough_cols, "embedding")

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Quantize valid vectors of equal length into the rows of an integer matrix."""
        return np.floor(self.scale * _to_matrix(vectors)).astype(np.int64) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA fit to ``n`` quantized points: exact ``sums``, unit ``components`` as columns, and explained variance."""

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, points: np.ndarray) -> np.ndarray:
        """Center the points and project them onto each component, scaled to unit variance."""
        centered, remainders = self._centred(points)
        return (centered - remainders / self.n) @ (
            self.components / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return each point's exact squared distance from the mean times n squared, or null if it overflows a long."""
        centered, remainders = self._centred(points)
        wrapped = np.square(self.n * centered - remainders).sum(axis=1)
        approximate = np.square(float(self.n) * centered - remainders).sum(axis=1)
        return pa.array(wrapped, mask=(wrapped < 0) | (approximate > 1.5 * 2**63))

    def _centred(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points minus the floor of the mean, and the mean's fractional part times n."""
        return points - (self.sums // self.n).astype(np.int64), (
            self.sums % self.n
        ).astype(np.int64)


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = 32,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit the top principal components of the population covariance of all valid vectors in ``embedding``.

    Vectors are excluded if they are null or empty, contain a null, NaN, infinity or a value beyond 2 ** 60 grid
    steps, or do not have the most common length (ties go to the greater length). Duplicate rows are all counted.
    Zero-variance directions cannot be whitened, so rank-deficient data yields fewer components, and an empty
    table or identical vectors yield none.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    vectors = grid.usable(embeddings)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    length = (
        length_counts.selectExpr("max_by(length, struct(count, length))").first()[0]
        or 0
    )
    if length > MAX_ORDER:
        raise ValueError(f"Vectors may have at most {MAX_ORDER} entries, not {length}")

    moments = _exact_moments(
        vectors.filter(F.size("embedding") == length), length, grid
    )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        embeddings.sparkSession, scatter, n_components
    )
    variances, explained = (
        np.array([float(value / divisor) for value in eigenvalues])
        for divisor in (n * n, scatter.trace())
    )
    return WhiteningModel(grid, n, sums, components, variances, explained)


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    passthrough_cols: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``whitened`` and ``deviation`` for each valid vector of the model's length.

    Requires no shuffle. Duplicate rows and rows with a null id are all transformed; other columns are ignored.
    """
    valid_df = model.grid.usable(embeddings, *passthrough_cols).filter(
        F.size("embedding") == len(model.sums)
    )
    broadcast_model = broadcast_with_code(embeddings.sparkSession, model)

    def whiten_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in batches:
            points = local_model.grid.points(batch["embedding"])
            projected = local_model.project(points)
            offsets = projected.shape[1] * np.arange(len(points) + 1, dtype=np.int32)
            results = pa.ListArray.from_arrays(
                offsets, projected.ravel()
            ), local_model.deviations(points)
            yield pa.record_batch(
                [*batch.columns[:-1], *results],
                [*passthrough_cols, "whitened", "deviation"],
            )

    schema = (
        StructType(valid_df.schema.fields[:-1])
        .add("whitened", ArrayType(DoubleType()))
        .add("deviation", "long")
    )
    return valid_df.mapInArrow(whiten_batches, schema)


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty."""

    def sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_prepend_ones(_to_matrix(batch["whitened"])) for batch in batches)
        totals = sum(block.T @ block for block in blocks)
        if np.ndim(totals):
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "total": totals.ravel()}
            )

    partial_sums = df.select("whitened").mapInArrow(
        sum_moments, "cell long, total double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("total").collect())
    if len(cells) <= 1:
        return 0.0
    means = (
        np.reshape([total for _, total in cells], (round(len(cells) ** 0.5), -1))
        / cells[0][1]
    )
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(float)
    return values.reshape(len(vectors), len(values) // len(vectors))


def _prepend_ones(points: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so that the Gram matrix also contains the row count and the column sums."""
    return np.insert(points, 0, 1, axis=1)


def _exact_moments(
    vectors: DataFrame, length: int, grid: QuantizationGrid
) -> np.ndarray:
    """Return the Gram matrix of the quantized points after ``_prepend_ones``, as Python integers."""
    partial_sums = vectors.mapInArrow(
        partial(_compute_partition_moments, grid),
        ", ".join(f"{name} long" for name in ("cell", *_DIGIT_COLUMNS)),
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(*(F.sum(F.col(name).cast("decimal(38, 0)")) for name in _DIGIT_COLUMNS))
        .toArrow()
    )
    cells, *digits = (
        [int(value) for value in column.to_pylist()] for column in totals.columns
    )

    moments = np.zeros((length + 1, length + 1), object)
    rows, columns = np.divmod(np.array(cells, int), length + 1)
    values = sum(
        np.array(digit, object) << _DIGIT_BITS * place
        for place, digit in enumerate(digits)
    )
    moments[rows, columns] = moments[columns, rows] = values
    return moments


def _compute_partition_moments(
    grid: QuantizationGrid, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch["embedding"][start : start + _MAX_EXACT_ROWS]
        for batch in batches
        for start in range(0, len(batch), _MAX_EXACT_ROWS)
    )
    totals = sum(
        _exact_gram_matrix(_prepend_ones(grid.points(vectors))) for vectors in chunks
    )
    if np.ndim(totals):
        cells = np.ravel_multi_index(np.triu_indices(len(totals)), totals.shape)
        digits = _split_into_digits(
            totals.ravel()[cells], _DIGIT_BITS, len(_DIGIT_COLUMNS)
        )
        yield pa.record_batch(
            [cells, *(digit.astype(np.int64) for digit in digits)],
            ["cell", *_DIGIT_COLUMNS],
        )


def _exact_gram_matrix(points: np.ndarray) -> np.ndarray:
    """Compute ``points.T @ points`` as Python integers, using limbs small enough for exact floating-point products."""
    n_limbs = -(-int(np.abs(points).max()).bit_length() // _LIMB_BITS)
    limbs = list(
        enumerate(
            limb.astype(float)
            for limb in _split_into_digits(points, _LIMB_BITS, n_limbs)
        )
    )
    return sum(
        (left.T @ right).astype(np.int64).astype(object)
        << _LIMB_BITS * (left_place + right_place)
        for left_place, left in limbs
        for right_place, right in limbs
    )


def _split_into_digits(
    values: np.ndarray, n_bits: int, n_digits: int
) -> list[np.ndarray]:
    """Split values into digits, least significant first. The last digit holds the sign and all remaining bits."""
    lower_digits = [
        values >> n_bits * place & 2**n_bits - 1 for place in range(n_digits - 1)
    ]
    return [*lower_digits, values >> n_bits * (n_digits - 1)]
