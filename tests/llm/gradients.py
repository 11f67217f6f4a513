"""Check a network's analytic gradients against central finite differences of its loss."""

from collections.abc import Callable

import numpy as np
import pytest

from headwater.llm.learning import Weights

_FINITE_DIFFERENCE_STEP = 1e-6


def assert_gradient(
    weights: Weights, gradient: Weights, loss_fn: Callable[[], float], *names: str
):
    for name in names:
        flat_weights = weights[name].reshape(-1)
        for index in np.argsort(-np.abs(gradient[name].ravel()))[:40:8]:
            flat_weights[index] += _FINITE_DIFFERENCE_STEP
            loss_plus = loss_fn()
            flat_weights[index] -= 2 * _FINITE_DIFFERENCE_STEP
            loss_minus = loss_fn()
            flat_weights[index] += _FINITE_DIFFERENCE_STEP
            numerical_grad = (loss_plus - loss_minus) / (2 * _FINITE_DIFFERENCE_STEP)
            assert gradient[name].ravel()[index] == pytest.approx(
                numerical_grad, rel=1e-4, abs=1e-8
            ), name
