"""PCA whitening: project embeddings onto their top principal components, each with mean 0 and variance 1.

Values are quantized to integers so that their sums and products are exact. The fitted model is therefore bitwise
reproducible regardless of row order, partitioning or the magnitude of the mean. Tasks emit only the scatter matrix,
whose size depends only on the embedding dimension.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, get, lit, posexplode, size

from bunkflow.llm.spectrum import leading_components
from bunkflow.llm.texts import lengths_to_run_ids, positions_within_runs

# Partial sums are split into high and low digits in this base, so Spark can sum them as decimals without overflow.
_SUM_BASE = 10**25
_DECIMAL_DIGITS = 38

_MAX_QUANTIZED_OFFSET = 2.0**61

_WHITENING_MODEL_SCHEMA = f"""
    scale double, zero_point bigint, n bigint, sums array<decimal({_DECIMAL_DIGITS}, 0)>, explained array<double>,
    variances array<double>, components array<array<double>>
"""


class QuantizationGrid(NamedTuple):
    """Quantizes a value c to floor(`scale` * c) + `zero_point`, clipped to within 2^61 of `zero_point`."""

    scale: float = 64
    zero_point: int = 0

    def points(self, vectors: pa.Array, dimension: int) -> np.ndarray:
        """Return one quantized row per vector, truncating or zero-padding each vector to `dimension`."""
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        if (lengths != dimension).any():
            padded = np.zeros((len(vectors), max(dimension, lengths.max())))
            padded[lengths_to_run_ids(lengths), positions_within_runs(lengths)] = values
            values = padded[:, :dimension]
        with np.errstate(over="ignore"):
            quantized = np.floor(values * self.scale).clip(
                -_MAX_QUANTIZED_OFFSET, _MAX_QUANTIZED_OFFSET
            )
        return (
            quantized.astype(np.int64).reshape(len(vectors), dimension)
            + self.zero_point
        )


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted to `n` quantized vectors with per-dimension `sums`.

    `explained` holds each component's explained variance ratio. Components with nonzero variance come first, and each
    has an entry in `variances` and a unit column vector in `components`.
    """

    grid: QuantizationGrid
    n: int
    sums: tuple[int, ...]
    explained: tuple[float, ...]
    variances: np.ndarray
    components: np.ndarray

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, the `whitened` vector and `deviation` for each valid row, without a shuffle.

        Zero-variance components cannot be scaled and are omitted from the vector. `deviation` is the squared norm of
        `n` * quantized vector - `sums`. It is exact, or null if it exceeds 38 digits. Null and duplicate ids are
        passed through. Vectors not seen during fitting are truncated or padded to the model's dimension.
        """
        schema = f"vec_id bigint, whitened array<double>, deviation decimal({_DECIMAL_DIGITS}, 0)"
        return _filter_valid_embeddings(embeddings).mapInArrow(self._project, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as one Parquet row, for projecting later vectors into the same space."""
        spectrum = (
            list(self.explained),
            self.variances.tolist(),
            self.components.T.tolist(),
        )
        row = (
            float(self.grid.scale),
            self.grid.zero_point,
            self.n,
            list(map(Decimal, self.sums)),
            *spectrum,
        )
        spark.createDataFrame([row], _WHITENING_MODEL_SCHEMA).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`, with no loss of precision."""
        row = spark.read.schema(_WHITENING_MODEL_SCHEMA).parquet(path).first()
        components = np.reshape(
            row.components, (len(row.variances), len(row.sums))
        ).T.copy()
        spectrum = tuple(row.explained), np.array(row.variances), components
        return cls(
            QuantizationGrid(row.scale, row.zero_point),
            row.n,
            tuple(map(int, row.sums)),
            *spectrum,
        )

    def _project(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = max(self.n, 1)
        num_components = len(self.variances)
        mean_floor = np.array([total // n for total in self.sums], np.int64)
        remainder = np.array([total % n for total in self.sums], np.int64)
        projection = self.components / np.sqrt(self.variances)
        for batch in batches:
            offsets = self.grid.points(batch["embedding"], len(self.sums)) - mean_floor
            whitened = (offsets - remainder / n) @ projection
            deviation_bound = len(self.sums) * (n * (_max_abs(offsets) + 1)) ** 2
            dtype = np.int64 if deviation_bound < 1 << 63 else object
            deviations = (
                ((n * offsets.astype(dtype) - remainder.astype(dtype)) ** 2)
                .sum(axis=1)
                .tolist()
            )
            nullable_deviations = [
                value if value < 10**_DECIMAL_DIGITS else None for value in deviations
            ]
            list_offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_components
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "whitened": pa.ListArray.from_arrays(
                        list_offsets, whitened.ravel()
                    ),
                    "deviation": pa.array(
                        nullable_deviations, pa.decimal128(_DECIMAL_DIGITS)
                    ),
                }
            )


def whitened_embeddings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Whiten the `embeddings` table in `source` to 32 components, returning one row per vector and component."""
    embeddings = spark.read.parquet(f"{source}/embeddings.parquet")
    whitened_df = whiten_embeddings(
        embeddings, components=32, grid=QuantizationGrid(scale=64, zero_point=1_000_000)
    )
    if target is None:
        return whitened_df
    whitened_df.write.parquet(target)
    return spark.read.parquet(target)


def whiten_embeddings(
    embeddings: DataFrame,
    components: int = 32,
    grid: QuantizationGrid = QuantizationGrid(),
) -> DataFrame:
    """Fit, apply and evaluate a whitening model, returning one row per valid input row and 1-based `component`.

    Each row has `vec_id`, the `whitened` value, the model's `n`, the row's `deviation` (null on 64-bit overflow), the
    component's `explained` variance ratio and the overall `identity_error`. A zero-variance component has a ratio of 0
    and null values. The result is empty if there are no valid rows.
    """
    model = fit_whitening(embeddings, components, grid)
    whitened_df = model.apply(embeddings)
    component_index = col("place")
    explained = lit(list(model.explained)).cast("array<double>")
    return whitened_df.select(
        "*", posexplode(explained).alias("place", "explained")
    ).select(
        "vec_id",
        (component_index + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        get("whitened", component_index).alias("whitened"),
        "explained",
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def fit_whitening(
    embeddings: DataFrame,
    components: int = 32,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Whitening:
    """Fit up to `components` principal components to the population covariance of the valid, quantized embeddings.

    `embeddings` must have `vec_id` and `embedding`; other columns are ignored. A row is valid unless its vector is null
    or contains a null or non-finite value. Duplicate rows are all counted. Vectors, including empty ones, are
    zero-padded to the length of the longest. Components with equal variance form an arbitrary but deterministic
    orthonormal basis of their eigenspace. If there are no valid rows, the model has no components.
    """
    if components < 1 or grid.scale <= 0:
        raise ValueError("components and the grid's scale must be positive")
    vectors = _filter_valid_embeddings(embeddings).select("embedding")
    dimension = vectors.agg(F.max(size("embedding"))).first()[0] or 0
    digit_fields = (
        f"high decimal({_DECIMAL_DIGITS}, 0), low decimal({_DECIMAL_DIGITS}, 0)"
    )
    partial_sums = vectors.mapInArrow(
        partial(_compute_partition_moments, grid, dimension),
        f"row bigint, column bigint, {digit_fields}",
    )
    moments = np.zeros((dimension + 1, dimension + 1), object)
    for row, column, high, low in (
        partial_sums.groupBy("row", "column").agg(F.sum("high"), F.sum("low")).collect()
    ):
        moments[row, column] = moments[column, row] = int(high) * _SUM_BASE + int(low)

    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, eigenvectors = leading_components(
        embeddings.sparkSession, scatter, components
    )
    explained = [float(value / scatter.trace()) for value in eigenvalues]
    explained += [0.0] * (min(components, dimension) - len(eigenvalues))
    variances = np.array([float(value / n**2) for value in eigenvalues])
    return Whitening(grid, n, tuple(sums), tuple(explained), variances, eigenvectors)


def identity_error(df: DataFrame) -> float:
    """Return max(abs(covariance - identity)) for the `whitened` vectors, or 0 if there are none."""

    def compute_gram_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            _prepend_ones(
                batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
            )
            for batch in batches
        )
        totals = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    gram_df = (
        df.select("whitened")
        .mapInArrow(compute_gram_matrix, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.array([total for _, total in sorted(gram_df.collect())])
    if len(totals) <= 1:
        return 0.0
    means = totals.reshape(math.isqrt(len(totals)), -1) / totals[0]
    # The values are already centred, so subtracting the residual mean causes no catastrophic cancellation.
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    typed_df = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity.
    return typed_df.filter(forall("embedding", lambda x: F.abs(x) < math.inf))


def _compute_partition_moments(
    grid: QuantizationGrid, dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the exact Gram matrix of a partition's quantized vectors. A prepended 1 also gives the count and sums."""
    moments = np.zeros((dimension + 1, dimension + 1), object)
    for batch in batches:
        points = grid.points(batch["embedding"], dimension)
        origin = np.append(0, points[0]).astype(object)
        offsets = _prepend_ones(points - points[0])
        # Matrix multiplication is much faster on doubles than on integers, and is exact below 2^53.
        if len(offsets) * _max_abs(offsets) ** 2 < 1 << 53:
            products = (
                (offsets.T.astype(float) @ offsets.astype(float))
                .astype(np.int64)
                .astype(object)
            )
        else:
            products = offsets.T.astype(object) @ offsets.astype(object)
        cross_terms = np.outer(origin, products[0])
        moments += (
            products
            + cross_terms
            + cross_terms.T
            + len(offsets) * np.outer(origin, origin)
        )
    rows, columns = np.triu_indices(dimension + 1)
    sums = moments[rows, columns]
    dtype = pa.decimal128(_DECIMAL_DIGITS)
    digits = {
        "high": pa.array(list(sums // _SUM_BASE), dtype),
        "low": pa.array(list(sums % _SUM_BASE), dtype),
    }
    yield pa.record_batch({"row": rows, "column": columns, **digits})


def _prepend_ones(values: np.ndarray) -> np.ndarray:
    return np.insert(values, 0, 1, axis=1)


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))
