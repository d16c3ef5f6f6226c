"""Generative label model for noisy labelling functions (LFs), fitted to the counts of each vote combination.

Each vote depends on the latent class and on at most one other vote (a dependency tree, Chow and Liu, 1968).
Expectation maximisation (EM) learns the LF accuracies and correlations, so that correlated LFs are not double-counted
(Ratner et al., "Data Programming", 2016). The input has one row per distinct vote combination, so its size is bounded
by a function of the number of LFs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Per-class prior probabilities that an LF abstains or fires, and the weight of that prior in documents.
_VOTE_PRIOR = np.array([[0.99, 0.01], [0.7, 0.3]])
_PRIOR_PSEUDO_COUNT = 2.0

# LFs whose residual correlation does not exceed this are treated as conditionally independent.
_MIN_CORRELATION = 0.2

_MIN_UNLABELLED_WEIGHT_CAP = 1_000.0
_MAX_ITERATIONS = 200


class LabelModel(NamedTuple):
    """Fitted model parameters. ``joint[c, i, a, j, b]`` is P(LF i votes a, LF j votes b | class c).

    ``parents`` holds each LF's parent in the dependency forest, or -1 for a root.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        return self.joint[:, :, :, 0, :].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of class 1 given that it fires."""
        fire_probs = self.prior[:, None] * self.marginals[:, :, 1]
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def residual_correlation(self) -> np.ndarray:
        """The pairwise correlation between LFs after conditioning on the class."""
        rates = self.marginals[:, :, 1]
        covariance = np.tensordot(
            self.prior,
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :],
            1,
        )
        std = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    @property
    def correlations(self) -> dict[tuple[int, int], float]:
        """The residual correlation of each pair of LFs that the model treats as dependent."""
        pairs = (
            sorted(pair) for pair in enumerate(self.parents.tolist()) if pair[1] >= 0
        )
        return {(i, j): float(self.residual_correlation[i, j]) for i, j in pairs}

    def evidence(self) -> np.ndarray:
        """Return log-likelihood ratios for class 1, where ``[i, a, b]`` is LF i voting a given its parent votes b."""
        lf_indices = np.arange(len(self.parents))
        marginals = self.marginals[..., None]
        conditionals = (
            np.moveaxis(self.joint[:, lf_indices, :, self.parents, :], 0, 1)
            / self.marginals[:, self.parents, None, :]
        )
        fire_prob_0, fire_prob_1 = np.where(
            self.parents[:, None, None] >= 0, conditionals, marginals
        )[:, :, 1]
        # Clamp so that a firing LF is never evidence against class 1, regardless of its parent's vote.
        fire_prob_0 = np.minimum(fire_prob_0, fire_prob_1)
        return np.log(
            np.stack(
                [(1 - fire_prob_1) / (1 - fire_prob_0), fire_prob_1 / fire_prob_0],
                axis=1,
            )
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of 0/1 votes."""
        log_ratios = self.evidence()[
            np.arange(votes.shape[1]), votes, votes[:, self.parents]
        ]
        return np.exp(
            -np.logaddexp(
                0, np.log(self.prior[0] / self.prior[1]) - log_ratios.sum(axis=1)
            )
        )


def _max_spanning_forest(gain: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning forest over the edges with positive gain."""
    parents = np.full(len(gain), -1)
    visited = np.arange(len(gain)) == 0
    while not visited.all():
        frontier_gain = np.where(visited[:, None] & ~visited, gain, -np.inf)
        parent, child = np.unravel_index(frontier_gain.argmax(), frontier_gain.shape)
        parents[child], visited[child] = parent if gain[parent, child] > 0 else -1, True
    return parents


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * num_lfs)
    pair_counts = np.stack([(one_hot.T * w) @ one_hot for w in weights]).reshape(
        2, num_lfs, 2, num_lfs, 2
    )
    class_counts = weights.sum(axis=1) + _PRIOR_PSEUDO_COUNT
    pseudo_counts = (
        _PRIOR_PSEUDO_COUNT
        * _VOTE_PRIOR[:, None, :, None, None]
        * _VOTE_PRIOR[:, None, None, None, :]
    )
    model = LabelModel(
        class_counts / class_counts.sum(),
        (pair_counts + pseudo_counts) / class_counts.reshape(2, 1, 1, 1, 1),
        np.full(num_lfs, -1),
    )
    independent = (
        model.marginals[:, :, :, None, None] * model.marginals[:, None, None, :, :]
    )
    likelihood_gain = np.einsum(
        "c,ciajb->ij", class_counts, model.joint * np.log(model.joint / independent)
    )
    # A dependency adds two parameters, so its Bayesian information criterion (BIC) penalty is log n.
    gain = np.where(
        model.residual_correlation > _MIN_CORRELATION,
        likelihood_gain - np.log(class_counts.sum()),
        0,
    )
    return model._replace(parents=_max_spanning_forest(gain))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> LabelModel:
    """Fit by EM to vote rows weighted by ``counts``. Rows whose ``labels`` are NaN are initialised from ``probs``.

    The total weight of unlabelled rows is capped at that of the labelled rows (Nigam et al., 2000), or at
    ``_MIN_UNLABELLED_WEIGHT_CAP`` if that is larger. Otherwise the latent class can drift to another factor that
    explains many votes, such as a language or a heavily duplicated text.
    """
    is_unlabelled = np.isnan(labels)
    weight_cap = max(counts[~is_unlabelled].sum(), _MIN_UNLABELLED_WEIGHT_CAP)
    counts = np.where(
        is_unlabelled,
        counts * weight_cap / max(counts[is_unlabelled].sum(), weight_cap),
        counts,
    )
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(is_unlabelled, probs, labels)
        model = _m_step(votes, counts * np.stack([1 - soft_labels, soft_labels]))
        probs, prev_probs = model.posterior(votes), probs
        if np.allclose(probs, prev_probs, rtol=0, atol=1e-5):
            break
    return model
