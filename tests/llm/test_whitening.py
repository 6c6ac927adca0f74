import math
from fractions import Fraction

import numpy as np
import pytest

from bunkflow.llm.spectrum import characteristic_polynomial, find_largest_roots
from bunkflow.llm.whitening import (
    QuantizationGrid,
    Whitening,
    fit_whitening,
    whitened_embeddings,
    whiten_embeddings,
)
from tests.comparing import to_multiset, read_source_rows, to_tuples
from tests.llm.corpus import create_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def create_embeddings_df(spark, vectors: np.ndarray):
    return create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def faddeev_leverrier(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial's coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.eye(len(matrix), dtype=object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients


def test_whitened_sample_matches_numpy_eigensolver(spark, sample):
    rows = sorted(read_source_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled / len(quantized)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(quantized))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])

    result = (
        whitened_embeddings(spark, sample)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    actual = {
        name: result[name].to_numpy().reshape(len(rows), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(rows)
    ).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] - expected * signs).max() < 1e-10
    assert (
        np.abs(actual["explained"] * eigenvalues.sum() / eigenvalues[:32] - 1).max()
        < 1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 < actual["identity_error"][0, 0] < 1e-13
    )


@pytest.mark.parametrize("rank, density", [(9, 1.0), (4, 1.0), (9, 0.2)])
def test_characteristic_polynomial_is_exact(spark, rank, density):
    rng = np.random.default_rng(rank)
    factor = (
        rng.integers(-(10**15), 10**15, (rank, 9)) * (rng.random((rank, 9)) < density)
    ).astype(object)
    assert characteristic_polynomial(spark, factor.T @ factor) == faddeev_leverrier(
        factor.T @ factor
    )


def test_isolates_close_repeated_and_small_roots():
    roots = [10**20 + 1, 10**20, 7, 7, 7, 1, 0, 0]
    actual = find_largest_roots(faddeev_leverrier(np.diag(np.array(roots, object))), 8)
    assert [(round(root.high), root.multiplicity) for root in actual] == [
        (10**20 + 1, 1),
        (10**20, 1),
        (7, 3),
        (1, 1),
    ]
    assert all(
        root.low < round(root.high) <= root.high < root.low * (1 + Fraction(1, 2**95))
        for root in actual
    )
    assert (
        len(find_largest_roots(faddeev_leverrier(np.diag(np.array(roots, object))), 3))
        == 3
    )


def test_finds_largest_roots_of_random_spectra_including_ties():
    rng = np.random.default_rng(3)
    for _ in range(40):
        roots = sorted(
            (rng.integers(0, 40, 24) ** rng.integers(1, 6)).tolist(), reverse=True
        )
        count, actual = rng.integers(1, 20), []
        for root in find_largest_roots(
            faddeev_leverrier(np.diag(np.array(roots, object))), count
        ):
            actual += [round(root.high)] * root.multiplicity
        assert actual == [root for root in roots if root and root >= roots[count - 1]]


def test_small_components_stay_accurate_with_extreme_outlier_and_large_mean(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([rng.normal(size=(200, 6)), 1e10 * rng.normal(size=6)]) + 1e12
    rows = to_tuples(
        whiten_embeddings(create_embeddings_df(spark, vectors))
        .select("deviation", "identity_error")
        .distinct()
    )
    assert len(rows) == 1 and rows[0][0] is None and rows[0][1] < 1e-5


def test_fit_is_bitwise_identical_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 10))
    embeddings_df = create_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df, 4)
    repartitioned_model = fit_whitening(
        embeddings_df.repartition(7), 4, QuantizationGrid(zero_point=10**15)
    )
    assert (
        model.components.tobytes() == repartitioned_model.components.tobytes()
        and model.explained == repartitioned_model.explained
    )
    unseen_df = create_df(spark, [(1, [*vectors[0].tolist(), 5.0])], VECTOR_SCHEMA)
    ((_, whitened, deviation),), expected = to_tuples(model.apply(unseen_df)), min(
        to_tuples(repartitioned_model.apply(embeddings_df))
    )
    assert (whitened, deviation) == (pytest.approx(expected[1]), expected[2])


def test_tied_components_are_orthonormal(spark):
    axes = np.diag([2.0, 1.0, 1.0, 1.0, 0.0])
    model = fit_whitening(create_embeddings_df(spark, np.vstack([axes, -axes])))
    assert model.explained == pytest.approx([4 / 7, 1 / 7, 1 / 7, 1 / 7, 0])
    assert np.allclose(
        model.components.T @ model.components, np.eye(4)
    ) and np.allclose(model.components[0], [1, 0, 0, 0])


def test_handles_invalid_and_edge_case_embeddings(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 0.0]),
        (8, [0.0, -math.inf, 1.0]),
    ]
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0]), (None, []), (2, [0.0])]
    embeddings_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    deviation = (4 * 32) ** 2
    signs = [(1, 1.0), (1, 1.0), (None, -1.0), (2, -1.0)]
    expected = [(vec_id, 1, 4, deviation, sign, 1.0, 0.0) for vec_id, sign in signs]
    assert to_multiset(whiten_embeddings(embeddings_df)) == to_multiset(
        expected + [(vec_id, 2, 4, deviation, None, 0.0, 0.0) for vec_id, _ in signs]
    )
    assert to_tuples(
        whiten_embeddings(create_df(spark, [(1, [1e300])], VECTOR_SCHEMA))
    ) == [(1, 1, 1, 0, None, 0.0, 0.0)]
    for degenerate_rows in ([], invalid_rows, [(1, [])]):
        assert whiten_embeddings(
            create_df(spark, degenerate_rows, VECTOR_SCHEMA)
        ).isEmpty()


@pytest.mark.parametrize("n_fitted", [0, 1, 300])
def test_reloaded_model_matches_original_on_unseen_vectors(spark, target, n_fitted):
    vectors = np.random.default_rng(4).normal(size=(320, 6)) * 1e3 + 1e15
    model = fit_whitening(create_embeddings_df(spark, vectors[:n_fitted]), 4)
    unseen_df = create_embeddings_df(spark, vectors[300:])
    model.save(spark, target)
    loaded = Whitening.load(spark, target)
    assert (loaded.grid, loaded.n, loaded.sums, loaded.explained) == (
        model.grid,
        n_fitted,
        model.sums,
        model.explained,
    )
    assert to_multiset(loaded.apply(unseen_df)) == to_multiset(model.apply(unseen_df))
