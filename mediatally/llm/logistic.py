"""Sparse logistic regression for the bounded training sample of a classifier chain."""

from dataclasses import dataclass
from itertools import count

import numpy as np

# Features enter the active set in growing batches, highest estimated gain first, until none has a positive gain.
_INITIAL_FEATURES = 16
_MIN_STAGES = 8
_SWEEPS_PER_STAGE = 12
_MAX_STEP = 1.0
_PRIOR_COUNT = 10
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format: the row index, column index (``places``) and value of each entry."""

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    row_count: int
    width: int

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the row-weighted sum of each column, with values raised to ``power``."""
        sums = np.zeros(self.width)
        for batch in (
            slice(start, start + _CELLS_PER_BATCH)
            for start in range(0, len(self.rows), _CELLS_PER_BATCH)
        ):
            weighted = row_weights[self.rows[batch]] * self.values[batch] ** power
            sums += np.bincount(self.places[batch], weighted, self.width)
        return sums

    def columns(self, col_indices: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each requested column. ``col_indices`` must be in ascending order."""
        entries = np.flatnonzero(
            np.bincount(col_indices, minlength=self.width).astype(bool)[self.places]
        )
        entries = entries[np.argsort(self.places[entries], kind="stable")]
        entries_by_column = np.split(
            entries, np.searchsorted(self.places[entries], col_indices)
        )[1:]
        return [
            (self.rows[indices], self.values[indices]) for indices in entries_by_column
        ]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights for sparse features, weights for a few dense inputs, and a bias."""

    weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(
        self, features: SparseFeatures, dense_inputs: np.ndarray
    ) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        entries = np.flatnonzero((self.weights != 0)[features.places])
        terms = self.weights[features.places[entries]] * features.values[entries]
        sparse_logits = np.bincount(features.rows[entries], terms, features.row_count)
        return _sigmoid(sparse_logits + dense_inputs @ self.input_weights + self.bias)


def fit_sparse_logistic(
    features: SparseFeatures,
    dense_inputs: np.ndarray,
    target: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit an L1-regularised logistic regression by coordinate descent, ignoring rows whose target is NaN.

    The penalty is adaptive: the less a feature's frequency differs between the classes, the more its weight is
    penalised. This keeps the model from using common words to fit label noise.
    """
    label_mask = (~np.isnan(target)).astype(float)
    target = np.nan_to_num(target)
    base_rate = (target.sum() + 0.01) / (label_mask.sum() + 1)
    all_rows = np.arange(len(target))
    columns = [
        (all_rows, np.ones(len(target))),
        *((all_rows, values) for values in dense_inputs.T),
    ]
    weights = np.zeros(len(columns))
    active_features = np.empty(0, np.int64)
    weights[0] = np.log(base_rate / (1 - base_rate))
    logits = np.full(len(target), weights[0])
    column_penalties = [0] + [penalty] * dense_inputs.shape[1]
    pos_freq = features.column_sums(target) / base_rate
    neg_freq = features.column_sums(label_mask - target) / (1 - base_rate)
    feature_penalties = penalty / (
        np.log((pos_freq + _PRIOR_COUNT) / (neg_freq + _PRIOR_COUNT)) ** 2 + 1e-9
    )

    for stage in count():
        predicted = _sigmoid(logits)
        excess = (
            np.abs(features.column_sums(label_mask * (target - predicted)))
            - feature_penalties
        )
        gains = excess.clip(min=0) ** 2 / (
            features.column_sums(label_mask * predicted * (1 - predicted), power=2) + 1
        )
        gains[active_features] = 0
        candidates = np.flatnonzero(gains)
        if stage >= _MIN_STAGES and not len(candidates):
            break
        new_features = np.sort(
            candidates[
                np.argsort(-gains[candidates], kind="stable")[
                    : _INITIAL_FEATURES << stage
                ]
            ]
        )
        active_features = np.append(active_features, new_features)
        weights = np.append(weights, np.zeros(len(new_features)))
        columns += features.columns(new_features)
        column_penalties += feature_penalties[new_features].tolist()
        for sweep in range(_SWEEPS_PER_STAGE):
            for j in np.flatnonzero(weights) if sweep else range(len(columns)):
                rows, values = columns[j]
                step = _newton_step(
                    weights[j],
                    values * label_mask[rows],
                    logits[rows],
                    target[rows],
                    column_penalties[j],
                )
                weights[j] += step
                logits[rows] += step * values

    bias, input_weights, active_weights = np.split(
        weights, [1, 1 + dense_inputs.shape[1]]
    )
    return LinearModel(
        np.bincount(active_features, active_weights, features.width),
        input_weights,
        bias.item(),
    )


def _newton_step(
    weight: float,
    values: np.ndarray,
    logits: np.ndarray,
    target: np.ndarray,
    penalty: float,
) -> float:
    predicted = _sigmoid(logits)
    hessian = (predicted * (1 - predicted) * values * values).sum() + 1e-9
    linear_term = weight * hessian + ((target - predicted) * values).sum()
    new_weight = np.sign(linear_term) * max(abs(linear_term) - penalty, 0) / hessian
    return min(max(new_weight - weight, -_MAX_STEP), _MAX_STEP)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(min=-700)))
