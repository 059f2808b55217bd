"""Weak supervision: train a classifier from noisy labeler votes, without ground truth labels.

Candidates with the same kind, votes and traits are indistinguishable to the label model and the
classifier, so both train on a table of pattern counts whose size is independent of the corpus.
"""

from typing import NamedTuple

import numpy as np

# Prior labeler accuracy, and the strength of the prior as a pseudo-count of candidates.
_PRESUMED_ACCURACY, _PRESUMED_COUNT = 0.85, 10.0

# Keep accuracies above chance and below 1, and stop a kind's prior outweighing a reliable labeler.
_ACCURACY_LIMITS = (0.6, 0.99)
_PRIOR_LIMITS = (0.25, 0.75)

_MAX_KIND_WEIGHT = 200
_MAX_STEPS, _CONVERGED = 500, 1e-10


class VotePatterns(NamedTuple):
    """One row per pattern: kind indicators, votes (1 for, -1 against, 0 abstain), traits and count."""

    kinds: np.ndarray
    votes: np.ndarray
    traits: np.ndarray
    counts: np.ndarray


class LabelModel(NamedTuple):
    """The positive class prior of each kind, and the accuracy of each labeler when it votes.

    Labeler errors are assumed to be independent (Dawid and Skene, 1979).
    """

    priors: np.ndarray
    accuracies: np.ndarray

    def log_odds(self) -> np.ndarray:
        """Return the log-odds weights of the kinds, followed by those of the labelers' votes."""
        probabilities = np.concatenate(self)
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, patterns: VotePatterns) -> np.ndarray:
        return _sigmoid(np.c_[patterns.kinds, patterns.votes] @ self.log_odds())


def estimate_reliabilities(patterns: VotePatterns) -> LabelModel:
    """Fit the label model by expectation-maximisation over candidates with at least one vote."""
    kinds, votes, _, counts = patterns
    counts = counts * votes.any(axis=1)
    model = LabelModel(
        np.full(kinds.shape[1], 0.5), np.full(votes.shape[1], _PRESUMED_ACCURACY)
    )
    for _ in range(_MAX_STEPS):
        n_positive = counts * model.posterior(patterns)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        priors = _smoothed_rate(n_positive @ kinds, counts @ kinds, 0.5)
        accuracies = _smoothed_rate(
            n_correct, counts @ (votes != 0), _PRESUMED_ACCURACY
        )
        prev_model = model
        model = LabelModel(
            priors.clip(*_PRIOR_LIMITS), accuracies.clip(*_ACCURACY_LIMITS)
        )
        if np.allclose(
            prev_model.log_odds(), model.log_odds(), rtol=0, atol=_CONVERGED
        ):
            break
    return model


def train_classifier(patterns: VotePatterns, model: LabelModel) -> np.ndarray:
    """Fit logistic regression weights for kinds, votes and traits to the label model's posteriors.

    Each pattern is augmented with copies that mask one labeler but keep the label, so the
    classifier learns to rely on traits when a labeler abstains. L2 regularization keeps weights
    with little supporting data close to the label model's.
    """
    kinds, votes, traits, counts = patterns
    labeler_masks = np.vstack([np.ones(votes.shape[1]), 1 - np.eye(votes.shape[1])])
    features = np.vstack([np.c_[kinds, votes * mask, traits] for mask in labeler_masks])
    labels = np.tile(model.posterior(patterns), len(labeler_masks))
    # Cap each kind's total weight so that one with millions of candidates cannot dominate.
    voted_counts = counts * votes.any(axis=1)
    balanced_counts = voted_counts / np.maximum(
        kinds @ (voted_counts @ kinds) / _MAX_KIND_WEIGHT, 1
    )
    sample_weights = np.tile(balanced_counts, len(labeler_masks)) / len(labeler_masks)

    initial_weights = np.r_[model.log_odds(), np.zeros(traits.shape[1])]
    # Invert an upper bound on the Hessian, so every step lowers the loss (Böhning, 1992).
    inv_hessian_bound = np.linalg.inv(
        (features.T * sample_weights) @ features / 4 + np.eye(len(initial_weights))
    )
    weights = initial_weights
    for _ in range(_MAX_STEPS):
        errors = sample_weights * (_sigmoid(features @ weights) - labels)
        weights = weights - inv_hessian_bound @ (
            features.T @ errors + weights - initial_weights
        )
    return weights


def _smoothed_rate(n_hits: np.ndarray, n_total: np.ndarray, prior: float) -> np.ndarray:
    return (n_hits + prior * _PRESUMED_COUNT) / (n_total + _PRESUMED_COUNT)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
