"""A two-layer binary MLP classifier, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48

_STEPS = 3000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
# L2 regularization strength. It is divided by the training set size, so it weakens with more data.
_PRIOR_STRENGTH = 0.3
# Every fifth row is held out from weight training and used to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 4, 161)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with mean-centred inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> MLPClassifier:
        """Train and calibrate on pre-shuffled rows. With no rows, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        holdout = slice(_CALIBRATION_STRIDE - 1, None, _CALIBRATION_STRIDE)
        model = cls(
            features.sum(axis=0, dtype=float) / max(len(labels), 1),
            rng.normal(0, np.sqrt(2 / num_features), (num_features, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if len(labels):
            model._descend(
                features, labels, np.delete(np.arange(len(labels)), holdout), rng
            )
        return model.calibrated(features[holdout], labels[holdout])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[1] / self.temperature)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return a copy with the best-fit temperature, regularized towards 1 for small samples."""
        batches = np.array_split(features, len(features) // _BATCH_ROWS + 1)
        margins = np.concatenate([self._forward(batch)[1] for batch in batches]) * (
            2 * labels - 1
        )
        losses = [
            np.logaddexp(0, -margins / t).sum() + np.log(t) ** 2 for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            (features - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )
        return hidden, hidden @ self.output_weights + self.output_bias

    def _descend(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        train_indices: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimize L2-regularized log loss in place, using Adam with learning rate decay to zero."""
        params = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        l2_penalty = _PRIOR_STRENGTH / len(train_indices)
        for step in range(1, _STEPS + 1):
            batch = train_indices[
                rng.integers(
                    len(train_indices), size=min(_BATCH_ROWS, len(train_indices))
                )
            ]
            gradients = self._gradients(features[batch], labels[batch], l2_penalty)
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> tuple:
        hidden, logits = self._forward(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return (
            (features - self.centre).T @ hidden_errors
            + l2_penalty * self.hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + l2_penalty * self.output_weights,
            errors.sum(keepdims=True),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
