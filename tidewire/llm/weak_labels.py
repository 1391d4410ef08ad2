"""Weak supervision: learn from the votes of noisy labelers, without ground-truth labels.

Labeler reliabilities are fitted to vote pattern counts, which Spark aggregates over the whole corpus. The
number of patterns is bounded by the possible vote combinations, regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

from tidewire.llm import arrays

# Prior probabilities that a labeler votes negative, abstains or votes positive (columns), given a negative
# or positive span (rows). ``_PRIOR_STRENGTH`` is the weight of the prior, as a pseudo-count of spans.
_PRIOR_VOTE_PROBS = np.array([[0.35, 0.62, 0.03], [0.04, 0.41, 0.55]])
PRIOR_POSITIVE_RATE = 0.15
_PRIOR_STRENGTH = 20.0


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray = _PRIOR_VOTE_PROBS,
    min_trust: float = 0.0,
    n_iter: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the Dawid-Skene (1979) model by expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeler, with values -1, 0 or 1. Returns each labeler's
    vote probabilities per class, laid out like ``prior``, and each pattern's posterior probability of being positive.

    Votes alone can't identify which cluster is the positive class, or which of two labelers that never agree
    is reliable. Each vote therefore retains at least a fraction ``min_trust`` of its prior log-likelihood ratio.
    """
    one_hot_votes = np.eye(3)[votes + 1]
    reliabilities = np.broadcast_to(prior, (votes.shape[1], 2, 3))
    ratio_bounds = (reliabilities[:, 1] / reliabilities[:, 0]) ** min_trust
    positive_rate = PRIOR_POSITIVE_RATE
    posterior = np.zeros(len(votes))
    for _ in range(n_iter):
        joint_probs = np.exp(
            np.einsum("plv,ltv->pt", one_hot_votes, np.log(reliabilities))
        ) * [1 - positive_rate, positive_rate]
        posterior = joint_probs[:, 1] / joint_probs.sum(1)
        class_counts = np.stack([1 - posterior, posterior], 1) * counts[:, None]
        vote_counts = (
            np.einsum("plv,pt->ltv", one_hot_votes, class_counts)
            + _PRIOR_STRENGTH * prior
        )
        reliabilities = vote_counts / vote_counts.sum(2, keepdims=True)
        p_given_neg = reliabilities[:, 0]
        p_given_pos = reliabilities[:, 1]
        p_given_pos[:, 0] = np.minimum(
            p_given_pos[:, 0], p_given_neg[:, 0] * ratio_bounds[:, 0]
        )
        p_given_neg[:, 2] = np.minimum(
            p_given_neg[:, 2], p_given_pos[:, 2] / ratio_bounds[:, 2]
        )
        reliabilities[:, :, 1] += 1 - reliabilities.sum(2)
        positive_rate = (
            class_counts[:, 1].sum() + _PRIOR_STRENGTH * PRIOR_POSITIVE_RATE
        ) / (counts.sum() + _PRIOR_STRENGTH)
    return reliabilities, posterior


def fit_classifier(
    features: np.ndarray,
    offsets: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    bias: float = 0.0,
    l2_penalty: float = 1.0,
    n_iter: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on probabilistic labels. Returns the observed feature ids and their weights.

    Row ``i`` has features ``features[offsets[i]:offsets[i + 1]]`` and represents ``counts[i]`` spans. Uses Nesterov's
    accelerated gradient, scaling each weight's step by a bound on its curvature so that rare features are learned too.
    """
    feature_ids, features = np.unique(features, return_inverse=True)
    row_lengths = np.diff(offsets)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(features, np.repeat(values, row_lengths), len(feature_ids))

    curvature = sum_by_feature(counts * row_lengths / 4) + l2_penalty
    weights = lookahead = np.zeros(len(feature_ids))
    for step in range(n_iter):
        predicted = 0.5 + 0.5 * np.tanh(
            (bias + arrays.segment_sums(lookahead[features], offsets)) / 2
        )
        prev_weights = weights
        weights = (
            lookahead
            - (
                sum_by_feature(counts * (predicted - soft_labels))
                + l2_penalty * lookahead
            )
            / curvature
        )
        lookahead = weights + (weights - prev_weights) * step / (step + 3)
    return feature_ids, weights
