"""The network's probabilities, its gradients and how often its weights move."""

import numpy as np
import pytest

from tidewater.llm.language_model import Network, Steps, log_likelihood, train_on

SIZES = np.array([1, 3, 5, 1])


@pytest.fixture
def net():
    net = Network(SIZES)
    draw = np.random.default_rng(3).normal
    for k, v in net.weights.items():
        net.weights[k] = draw(0, 0.5, v.shape).astype(np.float32)
    return net


def test_chances_of_all_tokens_add_up(net):
    ids = np.array([[4, 7, 2, last] for last in range(10)]).ravel()
    chance = log_likelihood(net, ids, np.arange(0, 41, 4))
    assert np.exp(chance[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_match_small_changes(net):
    ids, first, found = np.array([4, 7, 2, 2, 9, 0, 5, 1, 8, 3, 3]), np.array([0, 5, 6, 11]), {}

    class Kept(Steps):
        def move(self, name, rows, gradient, pace):
            found[name] = np.zeros_like(self.weights[name])
            found[name][rows] = gradient

    train_on(net, ids, first, 0.02, Kept(net.weights))
    for name, weights in net.weights.items():
        for at in np.ndindex(weights.shape):
            before, sides = weights[at], []
            for change in (0.01, -0.01):
                weights[at] = before + np.float32(change)
                sides.append(log_likelihood(net, ids, first).mean())
            weights[at] = before
            assert found[name][at] == pytest.approx((sides[0] - sides[1]) / 0.02, abs=2e-4), (name, at)


def test_rows_without_gradient_fade_later(net):
    steps, squares, draw = Steps(net.weights), np.zeros_like(net.weights["in"]), np.random.default_rng(5)
    expected = net.weights["in"].copy()
    for rows in ([0, 3], [3], [1, 3], [0]):
        gradient = np.zeros_like(expected)
        gradient[rows] = draw.normal(size=(len(rows), expected.shape[1]))
        squares = 0.95 * squares + 0.05 * gradient**2
        expected += 0.1 * gradient / (np.sqrt(squares) + 1e-5)
        steps.moment += 1
        steps.move("in", np.array(rows), gradient[rows], 0.1)
    assert np.allclose(net.weights["in"], expected, atol=1e-5)


def test_one_long_text_does_not_multiply_the_steps(net):
    first = np.append(np.arange(0, 64 * 20, 20), [64 * 20, 64 * 20 + 4000])
    steps = Steps(net.weights)
    train_on(net, np.random.default_rng(1).integers(0, 10, first[-1]), first, 0.02, steps)
    assert steps.moment <= 2 + first[-1] / (16 * 65)
