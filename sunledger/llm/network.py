"""A two-layer network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

# Every fifth example is held out from training and used to fit the temperature.
_CALIBRATION_STEP = 5

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and a single logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _build_constant_network(n_features: int, prediction: bool) -> Network:
    bias = np.array([np.inf if prediction else -np.inf])
    return Network(
        np.zeros(n_features),
        np.ones(n_features),
        np.zeros((n_features, 1)),
        np.zeros(1),
        np.zeros(1),
        bias,
    )


def _compute_gradients(
    weights: Sequence[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss with weight decay."""
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]


def _train_weights(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    shapes = ((inputs.shape[1], HIDDEN_UNITS), HIDDEN_UNITS, HIDDEN_UNITS, 1)
    weights = [rng.normal(0, 0.05, shape) for shape in shapes]
    first_moments, second_moments = (
        [np.zeros(shape) for shape in shapes] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(weights, inputs[batch], labels[batch])
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling; otherwise a small, perfectly classified set would drive it to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    candidates = np.geomspace(1 / 16, 16, 161)
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def fit_network(
    features: np.ndarray, labels: np.ndarray, blocks: Sequence[int], seed: int = 0
) -> Network:
    """Fit a network to boolean labels. It predicts a constant if there is only one class, or true if there are none.

    ``blocks`` gives the sizes of consecutive feature groups. Each group is scaled as a whole, so that the many
    noisy dimensions of a vector do not dominate a single informative feature.
    """
    if labels.all() or not labels.any():
        return _build_constant_network(features.shape[1], labels.all())
    centre = features.mean(axis=0)
    variances = np.add.reduceat(features.var(axis=0), np.cumsum(blocks) - blocks)
    scale = np.repeat(np.sqrt(np.where(variances > 1e-10, variances, 1)), blocks)
    held_out = np.zeros(len(labels), bool)
    for label in (False, True):
        held_out[
            np.flatnonzero(labels == label)[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
        ] = True
    weights = _train_weights(
        (features[~held_out] - centre) / scale, labels[~held_out], seed
    )
    network = Network(centre, scale, *weights)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[held_out]), labels[held_out]
        ),
    )
