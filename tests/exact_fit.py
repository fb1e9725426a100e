"""Reference multinomial logistic regression, solved exactly on one machine with Newton's method."""

import numpy as np


class ExactFit:
    def __init__(self, features, labels, inverse_penalty=1.0):
        self.classes, label_indices = np.unique(np.asarray(labels), return_inverse=True)
        x = _add_intercept(features)
        n_classes, n_terms = len(self.classes), x.shape[1]
        penalty = np.r_[0, np.ones(n_terms - 1)] / inverse_penalty

        def objective(weights):
            loss = -_log_probabilities(x, weights)[
                np.arange(len(x)), label_indices
            ].sum()
            return loss + (penalty * weights**2).sum() / 2

        weights = np.zeros((n_classes, n_terms))
        for _ in range(500):
            probs = np.exp(_log_probabilities(x, weights))
            gradient = (
                probs - np.eye(n_classes)[label_indices]
            ).T @ x + penalty * weights
            hessian = np.block(
                [
                    [
                        (x.T * (probs[:, i] * ((i == j) - probs[:, j]))) @ x
                        for j in range(n_classes)
                    ]
                    for i in range(n_classes)
                ]
            ) + np.diag(np.tile(penalty + 1e-9, n_classes))
            step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
            if (step * gradient).sum() < 1e-9:
                break
            while objective(weights - step) > objective(weights):
                step /= 2
            weights -= step
        self.weights = weights
        self.objective = objective
        self.minimum = objective(weights)

    def probabilities(self, features):
        return np.exp(_log_probabilities(_add_intercept(features), self.weights))

    def predict(self, features):
        return self.classes[self.probabilities(features).argmax(axis=1)]


def _add_intercept(features):
    return np.c_[np.ones(len(features)), np.asarray(features, dtype=float)]


def _log_probabilities(x, weights):
    logits = x @ weights.T
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
