"""A second-order factorization machine for binary classification (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a latent vector. The dot product of two latent vectors is the interaction weight
of their features, so the model can learn that an insult alongside a group's name is worse than the sum of the two.
"""

from dataclasses import dataclass

import numpy as np

BATCH_ROWS = 256


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with logit ``bias + dot(x, weights) + sum over i < j of dot(factors[i], factors[j]) * x[i] * x[j]``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Interactions take time linear in the number of features."""
        interactions = np.square(features @ self.factors).sum(1) - np.square(
            features
        ) @ np.square(self.factors).sum(1)
        logits = (self.bias + features @ self.weights + interactions / 2).astype(
            np.float64
        )
        return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam on the logistic loss. ``rank=0`` gives plain logistic regression.

    An L1 penalty on the weights and a group lasso penalty on the latent vectors drive most of them to zero.
    The group lasso penalty ramps up gradually, because the gradient vanishes when all latent vectors are near zero.
    """

    rank: int = 8
    steps: int = 600
    rate: float = 0.2
    weight_penalty: float = 5e-5
    factor_penalty: float = 4e-4
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Fit a model to the rows of ``features``. If either class is absent, learn only the smoothed base rate."""
        rng = np.random.default_rng(self.seed)
        n_features = features.shape[1]
        n_positives = int(labels.sum())
        bias = np.log(
            [(n_positives + 1) / (len(labels) - n_positives + 2)], dtype=np.float32
        )
        model = FactorizationMachine(
            bias,
            np.zeros(n_features, np.float32),
            np.zeros((n_features, self.rank), np.float32),
        )
        if not 0 < n_positives < len(labels):
            return model
        model.factors[:] = rng.normal(0, 0.02, model.factors.shape)
        params = (model.bias[:, None], model.weights[:, None], model.factors)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, self.steps + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
            grads = _compute_gradients(
                model, features[batch_indices].astype(np.float32), labels[batch_indices]
            )
            lr = self.rate * min(1, 2 - 2 * step / (self.steps + 1))
            settings = (
                (lr, 0),
                (lr, self.weight_penalty),
                (lr / 5, self.factor_penalty * step / self.steps),
            )
            for param, grad, m, v, (param_lr, penalty) in zip(
                params, grads, first_moments, second_moments, settings
            ):
                m += (grad - m) * 0.1
                v += (
                    np.square(grad).sum(1, keepdims=True) / max(param.shape[1], 1) - v
                ) * 0.01
                step_size = param_lr / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
                param -= step_size * m / (1 - 0.9**step)
                param *= np.maximum(
                    0,
                    1
                    - step_size
                    * penalty
                    / (np.linalg.norm(param, axis=1, keepdims=True) + 1e-12),
                )
        return model


def _compute_gradients(
    model: FactorizationMachine, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    errors = ((model.probabilities(features) - labels) / len(labels)).astype(
        np.float32
    )[:, None]
    all_pairs_grad = features.T @ (errors * (features @ model.factors))
    diagonal_grad = (np.square(features).T @ errors) * model.factors
    return [
        errors.sum(keepdims=True),
        features.T @ errors,
        all_pairs_grad - diagonal_grad,
    ]
