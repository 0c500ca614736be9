"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of lookup tables, each indexed by the bin of one feature or the bins of two.
See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (KDD 2013).
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# L2 regularisation added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
LEAF_PENALTY = 5.0

# Every nth row is held out from boosting as validation data for early stopping.
VALIDATION_STRIDE = 6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass
class Term:
    """A lookup ``table`` with one axis for each of its ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(features, edges, np.zeros([len(axis) + 1 for axis in edges]))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Return the gradient and Hessian sums per cell, stacked along the first axis."""
        sums = [np.bincount(cells, weights, self.table.size) for weights in derivatives]
        return np.reshape(sums, (2, *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.ravel()[term.cells(rows)] for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(rows))


@dataclass(frozen=True)
class CyclicBooster:
    """Cycles through the terms, adding a shallow tree scaled by ``learning_rate`` to each table.

    Main effects are fitted first. Then the ``n_pairs`` feature pairs that best explain the residuals are boosted
    in the same way. Each phase stops early after ``patience`` cycles without a lower validation loss.
    """

    bins: int = 64
    pair_bins: int = 16
    n_pairs: int = 6
    learning_rate: float = 0.08
    max_cycles: int = 150
    patience: int = 10

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit ``labels`` between 0 and 1. With too few rows to validate, the model predicts their smoothed mean."""
        model = AdditiveModel(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
        )
        if len(labels) < VALIDATION_STRIDE:
            return model
        fine_edges, coarse_edges = (
            [_compute_bin_edges(column, bins) for column in rows.T]
            for bins in (self.bins, self.pair_bins)
        )
        model = self._boost(
            model,
            [Term.blank((feature,), fine_edges) for feature in range(len(fine_edges))],
            rows,
            labels,
        )

        derivatives = _compute_derivatives(model.log_odds(rows), labels)
        pair_terms = [
            Term.blank(pair, coarse_edges)
            for pair in combinations(range(len(coarse_edges)), 2)
        ]
        pair_terms.sort(
            key=lambda term: -_fit_pair_tree(
                term.histogram(term.cells(rows), derivatives)
            )[0]
        )
        return self._boost(model, pair_terms[: self.n_pairs], rows, labels)

    def _boost(
        self,
        model: AdditiveModel,
        terms: list[Term],
        rows: np.ndarray,
        labels: np.ndarray,
    ) -> AdditiveModel:
        is_validation = np.arange(len(labels)) % VALIDATION_STRIDE == 0
        log_odds = model.log_odds(rows)
        all_cells = [term.cells(rows) for term in terms]
        best_loss, best_cycle, best_terms = np.inf, 0, []
        for cycle in range(self.max_cycles):
            for term, cells in zip(terms, all_cells):
                hist = term.histogram(
                    cells, _compute_derivatives(log_odds, labels) * ~is_validation
                )
                step = self.learning_rate * (
                    _fit_single_feature_tree(hist)
                    if len(term.features) == 1
                    else _fit_pair_tree(hist)[1]
                )
                term.table += step
                log_odds += step.ravel()[cells]
            loss = np.mean(
                np.logaddexp(0, log_odds[is_validation])
                - labels[is_validation] * log_odds[is_validation]
            )
            if loss < best_loss:
                best_loss, best_cycle = loss, cycle
                best_terms = [
                    Term(term.features, term.edges, term.table.copy()) for term in terms
                ]
            elif cycle - best_cycle >= self.patience:
                break
        return AdditiveModel(model.intercept, model.terms + best_terms)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced to also cover the gaps between clusters."""
    fractions = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.005, 0.995])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + fractions * (high - low)])
    )


def _compute_derivatives(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probability = sigmoid(log_odds)
    return np.stack([labels - probability, probability * (1 - probability)])


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_PENALTY)


def _compute_split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain of splitting after each bin of the last axis."""
    left_sums = hist.cumsum(axis=-1)
    return sum(
        child[0] * _leaf_value(child)
        for child in (left_sums, left_sums[..., -1:] - left_sums)
    )


def _leaf_values_per_bin(hist: np.ndarray, splits: list[int]) -> np.ndarray:
    """Return each bin's leaf value, with a new leaf starting at each bin index in ``splits``."""
    values = np.empty(hist.shape[1])
    for low, high in pairwise([0, *splits, len(values)]):
        values[low:high] = _leaf_value(hist[:, low:high].sum(axis=1))
    return values


def _fit_single_feature_tree(hist: np.ndarray) -> np.ndarray:
    """Greedily fit a depth-two tree to one feature's histogram and return a value per bin."""
    split = _compute_split_gains(hist).argmax() + 1
    children = [child for child in (hist[:, :split], hist[:, split:]) if child.size]
    return np.concatenate(
        [
            _leaf_values_per_bin(child, [_compute_split_gains(child).argmax() + 1])
            for child in children
        ]
    )


def _fit_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature, then each child on the other. Return its gain and cell values."""
    (gain, table), (transposed_gain, transposed_table) = _fit_rows_first_tree(
        hist
    ), _fit_rows_first_tree(hist.swapaxes(1, 2))
    return (
        (gain, table)
        if gain >= transposed_gain
        else (transposed_gain, transposed_table.T)
    )


def _fit_rows_first_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    upper = hist.cumsum(axis=1)
    lower = upper[:, -1:] - upper
    upper_gains = _compute_split_gains(upper)
    lower_gains = _compute_split_gains(lower)
    gains = upper_gains.max(axis=1) + lower_gains.max(axis=1)
    split_row = gains.argmax()
    table = np.empty(hist.shape[1:])
    table[: split_row + 1] = _leaf_values_per_bin(
        upper[:, split_row], [upper_gains[split_row].argmax() + 1]
    )
    table[split_row + 1 :] = _leaf_values_per_bin(
        lower[:, split_row], [lower_gains[split_row].argmax() + 1]
    )
    return gains[split_row], table
