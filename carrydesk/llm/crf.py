"""A linear-chain conditional random field with binary labels 0 and 1 (Lafferty et al., 2001).

Sequences are concatenated in one array, and `starts` flags the first item of each. Forward and
backward messages are prefix products of 2 x 2 matrices, computed by recursive doubling, so the
number of array operations grows only with log2 of the longest sequence length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from carrydesk.llm.optimise import minimise

# Log potentials are clipped to this, which keeps all products within the range of a double.
LOG_LIMIT = 50.0


class Posterior(NamedTuple):
    """Per-item marginals for label 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission scores `features @ weights` for label 1 and pairwise `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        starts: np.ndarray,
        penalty: float = 1.0,
    ) -> ChainModel:
        """Maximise the conditional log-likelihood of `labels` with an L2 `penalty`."""
        transition_ids = (2 * labels[:-1] + labels[1:])[~starts[1:]]
        observed = np.concatenate(
            [labels @ features, np.bincount(transition_ids, minlength=4)]
        )
        num_sequences = max(starts.sum(), 1)

        def unpack_model(params: np.ndarray) -> ChainModel:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = unpack_model(params).posterior(features, starts)
            expected = np.concatenate(
                [posterior.marginals @ features, posterior.transition_counts.ravel()]
            )
            value = (
                posterior.log_partition
                - observed @ params
                + penalty * params @ params / 2
            )
            return (
                value / num_sequences,
                (expected - observed + penalty * params) / num_sequences,
            )

        return unpack_model(minimise(loss, np.zeros(len(observed)), tolerance=1e-4))

    def posterior(self, features: np.ndarray, starts: np.ndarray) -> Posterior:
        """Run forward-backward over all sequences."""
        emission_potentials = np.exp(
            np.clip(features @ self.weights, -LOG_LIMIT, LOG_LIMIT)
        )
        transition_potentials = np.exp(np.clip(self.transitions, -LOG_LIMIT, LOG_LIMIT))
        # potentials[a, b, i] is the weight of label b at item i after label a. At a sequence start
        # it is independent of a, so the products need no other handling of sequence boundaries.
        potentials = np.where(
            starts, 1.0, transition_potentials[:, :, None]
        ) * np.stack([np.ones_like(emission_potentials), emission_potentials])
        max_length = np.diff(np.flatnonzero(starts), append=len(starts)).max(initial=0)

        forward = _compute_messages(potentials, max_length)
        backward = _compute_messages(
            potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
        )[:, ::-1]
        forward_scores = forward[:, None] * potentials
        pair_marginals = forward_scores * backward
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        log_partition = np.log(forward_scores.sum(axis=(0, 1))).sum()
        return Posterior(
            pair_marginals[:, 1].sum(axis=0), pair_marginals @ ~starts, log_partition
        )


def _compute_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Compute each item's normalised incoming message from the previous `max_length` potentials."""
    products = np.concatenate([np.ones((2, 2, 1)), potentials], axis=2)[:, :, :-1]
    span = 1
    while span < max_length:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products.sum(axis=0) / products.sum(axis=(0, 1))
