"""A two-layer NumPy neural network calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
STEPS = 3000
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-3
# Every Nth example is held out from training and used to fit the temperature.
CALIBRATION_SPLIT_DIVISOR = 5

_TEMPERATURES = np.geomspace(0.05, 50, 301)
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward((inputs - self.centre) / self.scale)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    @classmethod
    def fit(cls, inputs: np.ndarray, targets: np.ndarray) -> Network:
        """Train and calibrate a network on targets in [0, 1]. With no examples, it always predicts 0.5."""
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        weights = rng.normal(0, np.sqrt(2 / n_features), (n_features, HIDDEN_UNITS))
        network = cls(
            np.zeros(n_features),
            np.ones(n_features),
            weights,
            *map(np.zeros, (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
        )
        if not len(inputs):
            return network
        holdout = (
            np.arange(len(inputs)) % CALIBRATION_SPLIT_DIVISOR
            == CALIBRATION_SPLIT_DIVISOR - 1
        )
        network = replace(
            network,
            centre=inputs[~holdout].mean(axis=0),
            scale=inputs[~holdout].std(axis=0) + 1e-3,
        )
        network._train(
            (inputs[~holdout] - network.centre) / network.scale, targets[~holdout], rng
        )
        if not holdout.any():
            return network
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(inputs[holdout]), targets[holdout]
            ),
        )

    def _forward(self, standardized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(standardized @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(
        self, standardized: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        hidden, logits = self._forward(standardized)
        error = (sigmoid(logits) - targets) / len(targets)
        hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
        return [
            standardized.T @ hidden_error + WEIGHT_DECAY * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + WEIGHT_DECAY * self.output_weights,
            error.sum(keepdims=True),
        ]

    def _train(
        self, standardized: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the parameters in place to minimize cross-entropy, using Adam with linear learning rate decay."""
        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch = rng.integers(len(targets), size=BATCH_SIZE)
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - _SQUARE_MOMENTUM**step)
                / (1 - _MOMENTUM**step)
            )
            gradients = self._gradients(standardized[batch], targets[batch])
            for param, first_moment, second_moment, grad in zip(
                parameters, first_moments, second_moments, gradients
            ):
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (grad * grad - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, found by grid search.

    Targets are smoothed with one pseudocount per class, as in Platt scaling. Otherwise a small sample that
    happens to be classified perfectly would produce overconfident probabilities.
    """
    smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
    losses = [
        np.mean(np.logaddexp(0, logits / value) - smoothed * logits / value)
        for value in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
