"""Leading eigenvalues and eigenvectors of an integer scatter matrix, computed from its exact characteristic polynomial.

No rounding occurs until the eigenvalues are isolated, so their order, their multiplicities and the matrix rank are
exact, and small eigenvalues are as accurate as large ones. Steps that are cubic in the dimension run as Spark tasks:
one Hessenberg reduction per prime, and one root isolation and one inverse iteration per eigenvalue. See Cohen, "A
course in computational algebraic number theory" (1993), section 2.2.4, and Peters and Wilkinson, "Inverse iteration,
ill-conditioned equations and Newton's method" (1979).
"""

import decimal
import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

# Precision, in significant bits, to which each eigenvalue is bracketed.
ROOT_BITS = 96

_INVERSE_ITERATIONS = 2
_GUARD_DIGITS = 20


class RootInterval(NamedTuple):
    """An interval (`low`, `high`] containing `multiplicity` roots. `above` counts the roots greater than `high`."""

    low: Fraction
    high: Fraction
    multiplicity: int
    above: int


def leading_components(
    spark: SparkSession, scatter: np.ndarray, k: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `k` of the largest positive eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive. `scatter` must be a symmetric,
    positive semi-definite matrix of Python integers.
    """
    roots = find_largest_roots(
        characteristic_polynomial(spark, scatter), k, partial(_parallel_map, spark)
    )
    if not roots:
        return [], np.zeros((len(scatter), 0))
    eigenvalues = [root.high for root in roots for _ in range(root.multiplicity)][:k]
    # Orthonormalize with QR. Only the eigenvectors of a repeated eigenvalue are not already orthogonal.
    vectors = np.linalg.qr(
        np.hstack(_parallel_map(spark, partial(null_vectors, scatter), roots))[:, :k]
    ).Q
    return eigenvalues, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), range(len(eigenvalues))]
    )


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Return the exact coefficients of det(x I - scatter), highest degree first, via the Chinese remainder theorem."""
    # Each coefficient is a sum of principal minors, each bounded by its diagonal product (Hadamard's inequality).
    bound = math.prod(1 + entry for entry in scatter.diagonal())
    # Cap the primes so that a dot product of residues cannot overflow int64.
    candidates, primes, modulus = (
        _primes_below(math.isqrt((1 << 63) // (len(scatter) + 2))),
        [],
        1,
    )
    while modulus <= 2 * bound:
        primes.append(next(candidates))
        modulus *= primes[-1]
    combined = 0
    for prime, residues in zip(
        primes,
        _parallel_map(spark, partial(polynomial_modulo, scatter), primes),
        strict=True,
    ):
        cofactor = modulus // prime
        combined = (
            combined
            + (residues * pow(cofactor, -1, prime) % prime).astype(object) * cofactor
        )
    return [(value + bound) % modulus - bound for value in combined[::-1]]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial modulo `prime`, lowest degree first, using Hessenberg reduction."""
    reduced = (matrix % prime).astype(np.int64)
    size = len(matrix)
    for row in range(1, size - 1):
        pivot = row + int(reduced[row:, row - 1].argmax())
        if reduced[pivot, row - 1]:
            reduced[[row, pivot]] = reduced[[pivot, row]]
            reduced[:, [row, pivot]] = reduced[:, [pivot, row]]
            factors = (
                reduced[row + 1 :, row - 1]
                * pow(int(reduced[row, row - 1]), -1, prime)
                % prime
            )
            reduced[row + 1 :] = (
                reduced[row + 1 :] - np.outer(factors, reduced[row])
            ) % prime
            reduced[:, row] = (
                reduced[:, row] + reduced[:, row + 1 :] @ factors
            ) % prime

    # Row k holds the polynomial of the leading k x k submatrix, computed by cofactor expansion along its last column.
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    subdiagonal_products = np.ones(size, np.int64)
    polynomials[0, 0] = 1
    for col in range(size):
        subdiagonal_products[:col] = (
            subdiagonal_products[:col] * reduced[col, col - 1] % prime
        )
        cofactors = reduced[: col + 1, col] * subdiagonal_products[: col + 1] % prime
        polynomials[col + 1] = (
            np.roll(polynomials[col], 1) - cofactors @ polynomials[: col + 1]
        ) % prime
    return polynomials[size]


def find_largest_roots(
    polynomial: Sequence[int], k: int, map_fn: Callable = map
) -> list[RootInterval]:
    """Bracket the `k` largest positive roots of a polynomial, in descending order.

    The polynomial must be monic with only real, non-negative roots. Each root is bracketed independently, so `map_fn`
    can distribute the work across tasks.
    """
    deflated = [coefficient for coefficient in polynomial if coefficient]
    ranks = range(min(k, len(deflated) - 1))
    return (
        list(dict.fromkeys(map_fn(partial(_bracket_root, deflated), ranks)))
        if ranks
        else []
    )


def _bracket_root(polynomial: Sequence[int], rank: int) -> RootInterval:
    """Bracket the root at zero-based position `rank` in descending order. All roots must be positive.

    When all roots are real, Descartes' rule of signs gives the exact number above a point. Bisection uses these counts
    until the interval contains a single root, and then uses only the sign of the polynomial.
    """
    # The last two coefficients give a lower bound on the smallest root. This scale makes every root a large integer.
    scale_bits = ROOT_BITS + 2 + abs(polynomial[-2] // polynomial[-1]).bit_length()
    # Bisecting from a power of two gives midpoints with few significant bits, which keeps multiplication cheap.
    low = 0
    high = 1 << (polynomial[1].bit_length() + scale_bits)
    above_low = len(polynomial) - 1
    above_high = 0
    while (high - low) << ROOT_BITS > low:
        mid = (low + high) // 2
        numerator, denominator = Fraction(mid, 1 << scale_bits).as_integer_ratio()
        scaled = [
            coefficient << (denominator.bit_length() - 1) * i
            for i, coefficient in enumerate(polynomial)
        ]
        if above_low - above_high == 1:
            value = reduce(
                lambda acc, coefficient: acc * numerator + coefficient, scaled
            )
            above_mid = above_low if value * (-1) ** above_low > 0 else above_high
        else:
            above_mid = _count_roots_above(scaled, numerator)
        if above_mid > rank:
            low, above_low = mid, above_mid
        else:
            high, above_high = mid, above_mid
    return RootInterval(
        Fraction(low, 1 << scale_bits),
        Fraction(high, 1 << scale_bits),
        above_low - above_high,
        above_high,
    )


def null_vectors(scatter: np.ndarray, root: RootInterval) -> np.ndarray:
    """Return column vectors spanning the eigenspace of `root`, using inverse iteration with high-precision decimals."""
    width, size = root.high - root.low, len(scatter)
    # A shift just outside the interval keeps the system nonsingular without favouring any root inside it.
    shift = root.high + width
    with decimal.localcontext(
        prec=math.ceil(math.log10(scatter.trace() // width)) + _GUARD_DIGITS
    ):
        to_decimal = np.frompyfunc(decimal.Decimal, 1, 1)
        lu = to_decimal(scatter)
        permutation = np.arange(size)
        lu[permutation, permutation] -= (
            decimal.Decimal(shift.numerator) / shift.denominator
        )
        for row in range(size):
            pivot = row + np.abs(lu[row:, row]).argmax()
            lu[[row, pivot]], permutation[[row, pivot]] = (
                lu[[pivot, row]],
                permutation[[pivot, row]],
            )
            lu[row + 1 :, row] /= lu[row, row]
            lu[row + 1 :, row + 1 :] -= np.outer(lu[row + 1 :, row], lu[row, row + 1 :])

        vectors = to_decimal(
            np.random.default_rng(root.above).standard_normal((size, root.multiplicity))
        )
        for _ in range(_INVERSE_ITERATIONS):
            vectors = vectors[permutation]
            for row in range(size):
                vectors[row + 1 :] -= np.outer(lu[row + 1 :, row], vectors[row])
            for row in reversed(range(size)):
                vectors[row] /= lu[row, row]
                vectors[:row] -= np.outer(lu[:row, row], vectors[row])
            vectors /= np.abs(vectors).max(axis=0)
    return vectors.astype(float)


def _count_roots_above(polynomial: Sequence[int], point: int) -> int:
    """Count the roots above `point` from the sign changes in the polynomial's Taylor coefficients at that point."""
    quotient, signs = list(polynomial), []
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coefficient: acc * point + coefficient
        )
        if remainder:
            signs.append(remainder > 0)
    return sum(previous != current for previous, current in pairwise(signs))


def _primes_below(limit: int) -> Iterator[int]:
    divisors = np.arange(2, math.isqrt(limit) + 1)
    return (
        number
        for number in range(limit, len(divisors) + 1, -1)
        if number % 2 and (number % divisors).all()
    )


def _parallel_map(spark: SparkSession, work: Callable, items: Sequence) -> list:
    """Apply `work` to each item in parallel and collect the results in input order.

    Uses an RDD because no Spark SQL type can hold integers this large.
    """
    sc = spark.sparkContext
    return (
        sc.parallelize(items, min(len(items), sc.defaultParallelism))
        .map(work)
        .collect()
    )
