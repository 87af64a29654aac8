import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acclaim.learning.persistence import load_model, save_model
from acclaim.llm import bidiagonal, whitening
from acclaim.llm.whitening import fit_whitening, identity_error, compute_scatter, whiten
from tests.llm.corpora import documents

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SINGULAR_VALUES_STRATEGY = st.sampled_from(
    [0, 1e-9, 0.5, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-10, 3]
) | st.floats(1e-6, 10)


def table(spark, vectors):
    return documents(spark, enumerate(vectors), VECTORS_SCHEMA)


def whitened(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


def assert_valid_decomposition(matrix):
    squared_values, vectors = bidiagonal.compute_singular_vectors(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)
    np.testing.assert_allclose(
        np.sqrt(squared_values), expected, atol=1e-13 * expected[0]
    )
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13
    )
    scaled_vectors = vectors * squared_values[: vectors.shape[1]]
    np.testing.assert_allclose(
        matrix.T @ matrix @ vectors, scaled_vectors, atol=1e-12 * squared_values[0]
    )
    assert vectors.shape[1] >= (expected > 1e-12 * expected[0]).sum()


@given(st.lists(SINGULAR_VALUES_STRATEGY, min_size=1, max_size=24), st.integers(0, 999))
@settings(deadline=None, database=None, max_examples=300)
def test_svd_handles_repeated_close_and_zero_singular_values(values, seed):
    left, right = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, len(values), len(values)))
    )[0]
    assert_valid_decomposition(left * values @ right)
    assert_valid_decomposition(np.diag(values))


@given(
    st.integers(1, 6).flatmap(
        lambda size: st.lists(st.integers(-1, 1), min_size=size**2, max_size=size**2)
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_svd_handles_small_integer_matrices_with_zero_pivots(entries):
    assert_valid_decomposition(
        np.reshape(entries, (round(len(entries) ** 0.5), -1)).astype(float)
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** -np.array([0, 30, 5, 45, 12, 20])
    squared_values = bidiagonal.squared_singular_values(diagonal, diagonal[1:] * 3)
    assert np.log(squared_values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-12
    )


def test_whitening_matches_numpy_svd_with_ill_conditioned_covariance(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(0)
    x = (
        rng.normal(size=(300, 6))
        * np.geomspace(1, 1e-9, 6)
        @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
        + 5
    )
    x[:100] = x[0]
    df = table(spark, x.tolist())
    model = fit_whitening(df, 6)
    left, singular_values, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    np.testing.assert_allclose(model.variances, singular_values**2 / 300, rtol=1e-6)
    np.testing.assert_allclose(
        np.abs(whitened(df, model)), np.abs(left) * np.sqrt(300), atol=1e-4
    )
    assert (
        model.explained.sum() == pytest.approx(1) and identity_error(df, model) < 1e-6
    )
    assert identity_error(table(spark, (2 * x).tolist()), model) == pytest.approx(
        3, abs=1e-3
    )


def test_whitening_nulls_invalid_vectors_and_handles_ties_and_constant_dimensions(
    spark,
):
    valid_vectors = [[1, 0, 0.1], [-1, 0, 0.1], [0, 1, 0.1], [0, -1, 0.1]]
    invalid_vectors = [
        None,
        [],
        [1, None, 2],
        [1, np.nan, 2],
        [np.inf, 1, 2],
        [1, 2],
        [1.0] * 10_000,
    ]
    df = table(spark, valid_vectors + invalid_vectors).withColumnRenamed(
        "score", "whitened"
    )
    model = fit_whitening(df, 32)
    assert model.count == 4 and model.variances == pytest.approx([0.5, 0.5])
    result = whitened(df, model)
    np.testing.assert_allclose(
        np.transpose(result[:4]) @ result[:4], 4 * np.eye(2), atol=1e-12
    )
    assert result[4:] == [None] * 7 and whiten(df, model).columns == df.columns


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.1, 0.7]] * 3])
def test_missing_or_identical_vectors_yield_no_components(spark, vectors):
    df = table(spark, vectors)
    model = fit_whitening(df, 2)
    assert whitened(df, model) == [[] if vector else None for vector in vectors]
    assert len(model.explained) == identity_error(df, model) == 0


def test_merging_new_vectors_into_saved_scatter_matches_full_fit(spark, tmp_path):
    x = (
        np.random.default_rng(1).integers(-64, 64, (90, 5)) * [1, 2, 3, 4, 5]
        + 1_000_000
    )
    x[87:] += 500
    initial, update, empty = (
        compute_scatter(table(spark, batch.tolist()))
        for batch in (x[:87], x[87:], x[:0])
    )
    save_model(spark, empty.merged(initial), f"{tmp_path}/scatter")
    merged = load_model(spark, f"{tmp_path}/scatter").merged(update).merged(empty)
    save_model(spark, merged.whitening(4), f"{tmp_path}/model")
    model, (left, singular_values, _) = load_model(
        spark, f"{tmp_path}/model"
    ), np.linalg.svd(x - x.mean(axis=0))
    assert (model.count, model.sums) == (90, tuple(x.sum(axis=0)))
    np.testing.assert_allclose(
        model.explained, singular_values[:4] ** 2 / (singular_values**2).sum()
    )
    np.testing.assert_allclose(
        np.abs(whitened(table(spark, x.tolist()), model)),
        abs(left[:, :4]) * 90**0.5,
        atol=1e-8,
    )
    with pytest.raises(ValueError, match="cannot be merged"):
        merged.merged(compute_scatter(table(spark, [[1.0, 2.0]])))
