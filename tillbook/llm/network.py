"""A two-layer binary classifier calibrated with temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_PENALTY = 1.0
_CALIBRATION_SPLIT_DIVISOR = 5
_TEMPERATURE_GRID = np.geomspace(0.25, 8, 201)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, a tanh hidden layer and one temperature-scaled output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    parts: Sequence[int],
    hidden_size: int = 24,
    seed: int = 0,
) -> Network:
    """Train on a stratified 80% split and fit the temperature on the held-out rows.

    `parts` gives the number of columns in each feature group. Groups are scaled to the same total
    variance so that a wide group does not dominate. With no rows, the network always predicts 0.5.
    """
    num_features = features.shape[1]
    rng = np.random.default_rng(seed)
    hidden_weights = rng.normal(
        scale=1 / np.sqrt(num_features), size=(num_features, hidden_size)
    )
    weights = (
        hidden_weights,
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), weights)

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_SPLIT_DIVISOR - 1 :: _CALIBRATION_SPLIT_DIVISOR
            ]
        ] = True
    train_features = features[~is_holdout]
    feature_scale = np.maximum(train_features.std(axis=0), 1e-3) * np.sqrt(
        np.repeat(parts, parts)
    )
    network = Network(train_features.mean(axis=0), feature_scale, weights)
    _run_sgd(
        weights,
        (train_features - network.centre) / network.spread,
        labels[~is_holdout],
        rng,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature minimising log loss, regularised towards 1 when evidence is weak."""
    negative_margins = np.where(labels == 1, -logits, logits)
    losses = [
        np.logaddexp(0, negative_margins / temperature).sum()
        for temperature in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses + np.log(_TEMPERATURE_GRID) ** 2)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: tuple[np.ndarray, ...], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.tanh(features @ hidden_weights + hidden_bias)
    return activations, activations @ output_weights + output_bias


def _run_sgd(
    weights: tuple[np.ndarray, ...],
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss by minibatch SGD with momentum and L2 decay. Updates `weights` in place."""
    hidden_weights, _, output_weights, _ = weights
    weight_decay = _PENALTY / (len(labels) + _BATCH_SIZE)
    velocities = [np.zeros_like(param) for param in weights]
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        activations, logits = _forward(weights, features[batch_indices])
        output_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_grad = np.outer(output_grad, output_weights) * (1 - activations**2)
        gradients = (
            features[batch_indices].T @ hidden_grad + weight_decay * hidden_weights,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad + weight_decay * output_weights,
            output_grad.sum(),
        )
        for param, velocity, gradient in zip(weights, velocities, gradients):
            velocity *= _MOMENTUM
            velocity += gradient
            param -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
