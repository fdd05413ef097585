"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_NUM_FOLDS = 4
_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """Binary classifier with input standardisation, one ReLU hidden layer and a linear output layer."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of class 1 for each row."""
        return _forward(self.layers, (features - self.center) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32, seed: int = 0
) -> Network:
    """Train a network on all rows and calibrate its temperature on out-of-fold logits.

    If either class is too small to cross-validate, return a constant model that predicts the smoothed class 1 prior.
    """
    num_positives = int(labels.sum())
    if min(num_positives, len(labels) - num_positives) < 2:
        num_features = features.shape[1]
        prior_odds = (num_positives + 1) / (len(labels) - num_positives + 1)
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            [np.zeros((num_features, 1)), *np.zeros((2, 1)), np.log([prior_odds])],
        )
    folds = np.empty(len(labels), int)
    oof_logits = np.empty(len(labels))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        val_mask = folds == fold
        oof_logits[val_mask] = _fit(
            features[~val_mask], labels[~val_mask], hidden_size, seed
        ).logits(features[val_mask])
    margins = np.where(labels, oof_logits, -oof_logits)
    temperature = min(
        _TEMPERATURES, key=lambda value: np.logaddexp(0, -margins / value).mean()
    )
    return replace(
        _fit(features, labels, hidden_size, seed), temperature=float(temperature)
    )


def _fit(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> Network:
    """Minimise cross-entropy with Adam, using stronger L2 regularisation for smaller training sets."""
    rng, (num_samples, num_features) = np.random.default_rng(seed), features.shape
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-4
    inputs = (features - center) / scale
    l2_penalty = 0.003 + 5 / num_samples
    layers = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    ]
    means, variances = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(0, num_samples, _BATCH_SIZE)
        activations, logits = _forward(layers, inputs[batch])
        output_delta = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_delta = np.outer(output_delta, layers[2]) * (activations > 0)
        hidden_grad = inputs[batch].T @ hidden_delta + l2_penalty * layers[0]
        output_grad = activations.T @ output_delta + l2_penalty * layers[2]
        gradients = (
            hidden_grad,
            hidden_delta.sum(axis=0),
            output_grad,
            output_delta.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, mean, variance in zip(layers, gradients, means, variances):
            mean += 0.1 * (gradient - mean)
            variance += 0.001 * (gradient**2 - variance)
            layer -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return Network(center, scale, layers)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
