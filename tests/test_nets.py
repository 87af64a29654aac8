from dataclasses import replace

import numpy as np
import pytest

from acclaim.learning.nets.layers import Architecture
from acclaim.learning.nets.training import NeuralNet, fit_nets
from acclaim.learning.persistence import load_model, save_model
from acclaim.learning.trials import MAIN_TRIAL, with_trial
from tests.made_up import to_sorted_pandas, examples, names


@pytest.mark.parametrize(
    ("activation", "hard_output"), [("relu", False), ("tanh", False), ("sigmoid", True)]
)
def test_gradient_matches_finite_differences(activation, hard_output):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 3))
    y = rng.integers(0, 2, 20)
    net = Architecture(names(x), (5, 4), activation, hard_output)
    params = net.initial_weights(1) + rng.normal(size=len(net.initial_weights(1))) / 10

    def loss(weights):
        output = net.probabilities(weights, x)
        return -np.log(np.where(y == 1, output, 1 - output)).mean()

    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    np.testing.assert_allclose(
        net.gradient(params, x, y, 0.0)[0], numerical_grad, atol=1e-6
    )


def test_nets_learn_xor_deterministically_and_round_trip_through_save_and_load(
    spark, tmp_path
):
    x = np.random.default_rng(1).normal(size=(2000, 2)) + 5
    y = ((x[:, 0] > 5) != (x[:, 1] > 5)).astype(int)
    df = examples(spark, x, y)
    train_df = with_trial(df.where("asin < 'P001500'"))
    net = NeuralNet(Architecture(names(x), (16, 16)), step=0.01, batch=16, passes=8)
    model, _ = fit_nets(
        [net, replace(net, optimiser="sgd", schedule="adaptive")], train_df
    )
    scored = to_sorted_pandas(model.transform(df))
    assert (scored.prediction == y)[1500:].mean() > 0.95
    assert model.history[MAIN_TRIAL][-1][1] < model.history[MAIN_TRIAL][0][1]
    save_model(spark, net.fit(train_df.repartition(3)), str(tmp_path))
    assert scored.equals(
        to_sorted_pandas(load_model(spark, str(tmp_path)).transform(df))
    )
