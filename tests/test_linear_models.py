from dataclasses import replace

import numpy as np
import pytest

from acclaim.learning import blocks
from acclaim.learning.blocks import Blocks
from acclaim.learning.kernel_svm import KernelSvm
from acclaim.learning.naive_bayes import GaussianNaiveBayes, MomentRule
from tests import brute_force
from tests.made_up import to_sorted_pandas, examples, names


def add_intercept_column(x):
    return np.column_stack([x, np.ones(len(x))])


@pytest.fixture(scope="module")
def dense():
    """Return `(x, y)` with poorly scaled features, a constant column, a duplicate column and one outlier."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=600) > 0.3).astype(int)
    x = np.column_stack([x * [1, 1000, 0.01, 1], np.zeros(600), x[:, 0]])
    x[0, 3] = 1e6
    return x, y


def test_weighted_naive_bayes_matches_reference(spark, dense):
    x, y = dense
    weights = np.random.default_rng(1).uniform(1e-4, 1e-3, len(y))
    df = examples(spark, x, y, weight=weights)
    scored = to_sorted_pandas(GaussianNaiveBayes(names(x)).fit(df).transform(df))
    np.testing.assert_allclose(
        scored.probability, brute_force.naive_bayes(x, y, x, weights), atol=1e-10
    )


@pytest.mark.parametrize("label", [0, 1])
def test_naive_bayes_never_predicts_unseen_class(spark, label):
    df = examples(spark, np.array([[0.0], [1e12]]), np.array([label, label]))
    assert (
        to_sorted_pandas(
            GaussianNaiveBayes(("x0",)).fit(df.limit(1)).transform(df)
        ).probability.tolist()
        == [label] * 2
    )
    scored = to_sorted_pandas(MomentRule(("x0",)).fit(df).transform(df))
    assert (
        scored.prediction.tolist() == [label] * 2
        and scored[f"score_{1 - label}"].isna().all()
    )


def test_squaring_variance_can_flip_moment_rule_prediction(spark):
    model = MomentRule(("x0",)).fit(
        examples(spark, np.array([[0.0], [1], [2], [6]]), np.array([0, 0, 1, 1]))
    )
    row = model.transform(examples(spark, np.array([[1.5]]), np.array([0]))).first()
    np.testing.assert_allclose(
        np.exp([row.score_0, row.score_1]), [0.415107, 0.190875], atol=1e-6
    )
    assert (row.prediction, row.prediction_squared) == (0, 1)


def test_kernel_svm_agrees_with_exact_solver_on_radial_boundary(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    y = ((x**2).sum(axis=1) + rng.normal(size=500) > 2.5).astype(int)
    df = examples(spark, x, y)
    scored = to_sorted_pandas(KernelSvm(names(x)).fit(df).transform(df))
    assert (
        scored.prediction == (brute_force.kernel_svm_margins(x, y, x) > 0)
    ).mean() > 0.95
