"""Logistic regression and bounded sampling of labelled training rows."""

from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.frames import AliasedInput

MAX_ITERATIONS = 300
CONVERGENCE_TOLERANCE = 1e-6
LBFGS_HISTORY_SIZE = 10
BIAS_PENALTY = 0.01


def sample_labelled_rows(
    rows: DataFrame,
    row_id: Column,
    labels: DataFrame,
    id_column: str,
    label_columns: Sequence[str],
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by seeded hash; return their rows with a `labels` array.

    Ids with multiple label rows take the maximum of each label, and are dropped if any label is
    still null. Any positive value counts as 1. Only ids are shuffled; the sample is broadcast.
    """
    aliased = AliasedInput(labels)
    max_labels = [
        F.max(aliased[name].cast("double") > 0).cast("int") for name in label_columns
    ]
    labels_by_id = aliased.rows.groupBy(aliased[id_column].alias("labelled_id"))
    labels_by_id = labels_by_id.agg(F.array(*max_labels).alias("labels")).filter(
        F.forall("labels", F.isnotnull)
    )
    matched_df = labels_by_id.join(
        rows.select(row_id.alias("labelled_id")), "labelled_id", "left_semi"
    )
    sample_df = matched_df.orderBy(
        F.xxhash64(F.lit(seed), "labelled_id"), "labelled_id"
    ).limit(max_rows)
    return rows.join(F.broadcast(sample_df), row_id == F.col("labelled_id"))


class Sparse:
    """A sparse matrix in coordinate (COO) format with left and right vector multiplication."""

    __array_ufunc__ = None

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple
    ):
        self.rows = rows
        self.columns = columns
        self.values = values
        self.shape = shape
        self.dtype = values.dtype

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def beside(self, dense: np.ndarray) -> "Sparse":
        """Return this matrix with the columns of `dense` appended on the right."""
        rows, columns = np.indices(dense.shape, np.int32).reshape(2, dense.size)
        return Sparse(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()], dtype=self.dtype),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )

    def scaled(self, factors: np.ndarray) -> "Sparse":
        """Return this matrix with each column multiplied by its scale factor."""
        factors = factors.astype(self.dtype)
        nonzero = (factors != 0)[self.columns]
        columns = self.columns[nonzero]
        return Sparse(
            self.rows[nonzero],
            columns,
            self.values[nonzero] * factors[columns],
            self.shape,
        )


class LogisticModel(NamedTuple):
    """The weights and bias of a logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray | Sparse) -> np.ndarray:
        return (features @ self.weights.astype(features.dtype)).astype(
            np.float64
        ) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray | Sparse,
    targets: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Minimise the weighted log loss plus an L2 `penalty`. With no rows, the model predicts 0.5."""
    l2_penalties = np.append(np.full(features.shape[1], penalty), BIAS_PENALTY)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = LogisticModel(params[:-1], params[-1]).log_odds(features)
        errors = sample_weight * (sigmoid(log_odds) - targets)
        loss = np.sum(sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds))
        grad = np.append(errors.astype(features.dtype) @ features, errors.sum())
        return loss + l2_penalties @ params**2 / 2, grad + l2_penalties * params

    params = _minimise(loss_and_grad, np.zeros(len(l2_penalties)))
    return LogisticModel(params[:-1], float(params[-1]))


def _minimise(loss_and_grad, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / (1 + np.linalg.norm(step))
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )

        for _ in range(30):
            new_loss, new_grad = loss_and_grad(params + step)
            if new_loss <= loss + 1e-4 * (grad @ step):
                break
            step = step / 2
        if (
            loss - new_loss <= CONVERGENCE_TOLERANCE * (1 + loss)
            or step @ (new_grad - grad) <= 0
        ):
            break
        history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params
