"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups: one table over the bins of each feature, and one over the
coarse bins of each selected feature pair. The tables are fitted by cyclic boosting, which updates
each term in turn with a shallow tree trained only on that term's features and scaled by a small
learning rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2

_L2_PENALTY = 1.0
_MAX_LEAF_VALUE = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis and one array of bin edges per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, samples: np.ndarray, features: Sequence[int], num_bins: int
    ) -> "Term":
        edges = tuple(_bin_edges(samples[:, feature], num_bins) for feature in features)
        return cls(
            tuple(features),
            edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
        )

    def crossed(self, other: "Term") -> "Term":
        shape = self.table.shape + other.table.shape
        return Term(
            self.features + other.features, self.edges + other.edges, np.zeros(shape)
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_pairs: int = 6,
    num_rounds: int = 60,
    learning_rate: float = 0.03,
) -> AdditiveModel:
    """Fit the main effects, then the `num_pairs` interactions that best explain the residuals.

    With no training samples, the model always predicts 0.5.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        Term.blank(samples, [i], FEATURE_BINS) for i in range(samples.shape[1])
    ]
    _boost(main_effects, samples, labels, log_odds, num_rounds, learning_rate)

    def score_interaction(term: Term) -> float:
        return _best_pair_split(
            _histogram(term, term.cells(samples), labels, log_odds)
        )[1]

    coarse_terms = [
        Term.blank(samples, term.features, PAIR_BINS) for term in main_effects
    ]
    candidates = [
        first.crossed(second) for first, second in combinations(coarse_terms, 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:num_pairs]
    _boost(interactions, samples, labels, log_odds, num_rounds, learning_rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return half quantile and half equal-width bin edges, so that sparse tails are resolved."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.union1d(np.quantile(values, fractions), low + fractions * (high - low))


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(num_rounds):
        for term, cells in term_cells:
            sums = _histogram(term, cells, labels, log_odds)
            tree = (
                _grow_tree(sums, TREE_DEPTH)
                if term.table.ndim == 1
                else _best_pair_split(sums)[0]
            )
            term.table[...] += learning_rate * tree
            log_odds += learning_rate * tree.ravel()[cells]


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the residuals and the log-loss Hessians in each cell."""
    probabilities = _sigmoid(log_odds)
    weights = labels - probabilities, probabilities * (1 - probabilities)
    sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.reshape(sums, (2, *term.table.shape))


def _grow_tree(sums: np.ndarray, max_depth: int) -> np.ndarray:
    """Grow a tree greedily up to `max_depth` and return the leaf value for each bin."""
    total = sums.sum(axis=1)
    if max_depth and sums.shape[1] > 1:
        left_sums = sums.cumsum(axis=1)[:, :-1]
        gains = _gain(left_sums) + _gain(total[:, None] - left_sums)
        if gains.max() > _gain(total):
            children = np.hsplit(sums, [gains.argmax() + 1])
            return np.concatenate(
                [_grow_tree(child, max_depth - 1) for child in children]
            )
    return np.full(sums.shape[1], _leaf_value(total))


def _best_pair_split(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the per-cell leaf values and the gain of the best tree with one split per feature."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    gains = sum(map(_gain, quadrants)) - _gain(total)
    best_row, best_column = np.unravel_index(gains.argmax(), gains.shape)
    leaves = np.array(
        [_leaf_value(quadrant[:, best_row, best_column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return leaves[2 * (rows > best_row) + (columns > best_column)], float(gains.max())


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_value(sums: np.ndarray) -> float:
    return float(
        np.clip(sums[0] / (sums[1] + _L2_PENALTY), -_MAX_LEAF_VALUE, _MAX_LEAF_VALUE)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
