"""A generalised additive model with pairwise interactions for binary classification.

The log odds are a sum of lookup tables: one per feature and one per selected feature pair.
Scoring therefore takes only a few additions, and each table can be plotted for interpretation.
The tables are fitted by cyclic gradient boosting of shallow trees. See Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions" (KDD 2013).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The L2 penalty `ridge` shrinks low-support leaves towards 0."""

    cycles: int = 60
    learning_rate: float = 0.08
    depth: int = 2
    ridge: float = 2.0
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 12


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
    ) -> Term:
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit a model to a feature matrix and 0/1 labels. With no samples, it predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        features = range(samples.shape[1])

        main_edges = [_compute_bin_edges(column, params.bins) for column in samples.T]
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        _boost(main_effects, samples, labels, log_odds, params)

        interaction_edges = [
            _compute_bin_edges(column, params.pair_bins) for column in samples.T
        ]
        grad_stats = _compute_residuals_and_hessians(labels, log_odds)

        def compute_gain(term: Term) -> float:
            return _fit_interaction_tree(
                *_build_histograms(term, term.cells(samples), grad_stats), params.ridge
            )[0]

        interactions = [
            Term.blank(pair, interaction_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(interactions, key=compute_gain, reverse=True)[
            : params.pairs
        ]
        _boost(interactions, samples, labels, log_odds, params)
        return cls(intercept, (*main_effects, *interactions))

    def probability(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda x: x.tolist() if hasattr(x, "tolist") else vars(x)
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        payload = json.loads(text)
        terms = (
            Term(
                tuple(t["features"]),
                tuple(map(np.array, t["edges"])),
                np.array(t["table"]),
            )
            for t in payload["terms"]
        )
        return cls(payload["intercept"], tuple(terms))


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Add one shallow tree per term per cycle, updating the tables and `log_odds` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(params.cycles):
        for term, cells in zip(terms, cells_by_term):
            histograms = _build_histograms(
                term, cells, _compute_residuals_and_hessians(labels, log_odds)
            )
            if term.table.ndim == 1:
                step = params.learning_rate * _fit_tree(
                    *histograms, params.ridge, params.depth
                )
            else:
                step = (
                    params.learning_rate
                    * _fit_interaction_tree(*histograms, params.ridge)[1]
                )
            term.table[...] += step
            log_odds += step.take(cells)


def _compute_residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of the log loss for each sample."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _build_histograms(
    term: Term, cells: np.ndarray, grad_stats: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
        for stat in grad_stats
    ]


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, ridge: float, depth: int
) -> np.ndarray:
    """Greedily fit a tree to one feature and return the leaf value for each bin."""
    if depth == 0 or len(residuals) == 1:
        return np.full(len(residuals), residuals.sum() / (hessians.sum() + ridge))
    gains = (
        _compute_split_sums(residuals) ** 2 / (_compute_split_sums(hessians) + ridge)
    ).sum(0)
    split = 1 + gains[:-1].argmax()
    children = slice(0, split), slice(split, None)
    return np.concatenate(
        [_fit_tree(residuals[s], hessians[s], ridge, depth - 1) for s in children]
    )


def _fit_interaction_tree(
    residuals: np.ndarray, hessians: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with one split on each of two features."""
    # Axes: (first feature's side, its split, second feature's side, its split).
    residual_sums, hessian_sums = (
        _compute_split_sums(_compute_split_sums(h).transpose(2, 0, 1)).transpose(
            2, 3, 0, 1
        )
        for h in (residuals, hessians)
    )
    leaf_values = residual_sums / (hessian_sums + ridge)
    gains = (residual_sums * leaf_values).sum((0, 2))
    first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
    sides = [
        (np.arange(n) > split).astype(int)
        for n, split in zip(gains.shape, (first_split, second_split))
    ]
    return gains.max(), leaf_values[:, first_split, :, second_split][np.ix_(*sides)]


def _compute_split_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the left and right sums for a split after each bin along the first axis."""
    left_sums = histogram.cumsum(0)
    return np.stack([left_sums, left_sums[-1] - left_sums])


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    quantiles = np.linspace(0, 1, num_bins - num_bins // 4 + 1)[1:-1]
    split_idx = np.union1d(
        np.searchsorted(counts.cumsum(), quantiles * len(values)), widest_gaps
    )
    split_idx = split_idx[split_idx < len(distinct) - 1]
    return (distinct[split_idx] + distinct[split_idx + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
