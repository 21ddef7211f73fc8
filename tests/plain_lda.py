"""Simple reference implementation of single-document LDA inference, to verify the batched one."""

from __future__ import annotations

from collections import Counter
from itertools import count

import numpy as np

from topicloom.model import TopicModel


def digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 200
    correction = sum(1 / (x + step) for step in range(200))
    return (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
        - correction
    )


def infer(
    tokens: list[str], model: TopicModel, max_iterations: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's topic mixture and terms-by-topics matrix of weighted responsibilities."""
    counts = Counter(tokens)
    vocabulary = model.vocabulary
    tfidf = (
        np.array([counts[term] for term in vocabulary.terms.to_pylist()])
        * vocabulary.idf
    )
    if not tfidf.any():
        return np.zeros(model.num_topics), np.zeros(model.masses.shape)
    expected_log_beta = digamma(model.masses) - digamma(model.masses.sum(axis=0))

    def compute_responsibilities(gamma: np.ndarray) -> np.ndarray:
        log_phi = expected_log_beta + digamma(gamma)
        unnormalized_phi = np.exp(log_phi - log_phi.max(axis=1, keepdims=True))
        return (
            tfidf[:, None]
            * unnormalized_phi
            / unnormalized_phi.sum(axis=1, keepdims=True)
        )

    gamma = np.ones(model.num_topics)
    for iteration in count(1):
        previous_gamma, gamma = gamma, model.doc_prior + compute_responsibilities(
            gamma
        ).sum(axis=0)
        if np.abs(gamma - previous_gamma).mean() <= 1e-3 or iteration == max_iterations:
            return gamma / gamma.sum(), compute_responsibilities(gamma)
