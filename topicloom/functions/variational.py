"""Per-document variational inference for LDA, run inside Spark tasks on slices of Arrow batches.

Implements the local step (E-step) of Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet
Allocation" (2010). Every document has the same initialization and converges independently, so its
result depends only on its own terms, not on other documents in the batch or on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import TypedDict

import numpy as np

from topicloom.functions.bags import BagOfWordsBatch, find_equal_runs

TOLERANCE = 1e-3
# Term-topic affinities per working set: about 2 MB, small enough to stay in the CPU cache.
WORKING_SET_CELLS = 1 << 18
# A working set is regrouped once at most this fraction of its documents has yet to converge.
REGROUP_SHARE = 0.7
# Added to both factors of an affinity, so that their product cannot underflow to zero.
MIN_FACTOR = 1e-140
# Coefficients B(2n) / 2n of the asymptotic series of digamma, for n >= 1.
DIGAMMA_SERIES = (1 / 12, -1 / 120, 1 / 252, -1 / 240, 1 / 132, -691 / 32760, 1 / 12)
# Coefficients of 1/z, 1/z^3, ... in the asymptotic series of exp(digamma(z + 1/2)) - z.
EXP_DIGAMMA_SERIES = (
    1 / 24,
    -37 / 5760,
    10313 / 2903040,
    -5509121 / 1393459200,
    0.007365033269308669,
    -0.020734675824368137,
    0.08238185223878776,
)


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for x > 0 to about 1e-13, by recurrence from the series at ``x + 6``."""
    shifted = x + 6.0
    inverse = 1.0 / shifted
    inverse_squared = inverse * inverse
    series = DIGAMMA_SERIES[-1] * inverse_squared
    for coefficient in DIGAMMA_SERIES[-2::-1]:
        series += coefficient
        series *= inverse_squared
    inverse *= 0.5
    result = np.log(shifted)
    result -= inverse
    result -= series
    result += _digamma_shift_correction(x)
    return result


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` to 12 digits, using a dedicated series with no logarithm."""
    shifted = x + 5.5
    inverse = 1.0 / shifted
    inverse_squared = inverse * inverse
    series = EXP_DIGAMMA_SERIES[-1] * inverse_squared
    for coefficient in EXP_DIGAMMA_SERIES[-2:0:-1]:
        series += coefficient
        series *= inverse_squared
    series += EXP_DIGAMMA_SERIES[0]
    series *= inverse
    series += shifted
    series *= np.exp(_digamma_shift_correction(x))
    return series


def _digamma_shift_correction(x: np.ndarray) -> np.ndarray:
    """Compute ``digamma(x) - digamma(x + 6)`` by summing -1/x ... -1/(x + 5) in symmetric pairs."""
    shifted = x + 5.0
    endpoint_product = x * shifted
    correction = -1.0 / endpoint_product
    correction -= 1.0 / (endpoint_product + 4.0)
    correction -= 1.0 / (endpoint_product + 6.0)
    shifted += x
    correction *= shifted
    return correction


def trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma by central difference to about 1e-8, enough for a damped Newton step."""
    step = 1e-4 * x
    return (digamma(x + step) - digamma(x - step)) / (2.0 * step)


def expected_log(concentration: np.ndarray) -> np.ndarray:
    """Compute E[ln p] under the Dirichlet distribution in each row."""
    return digamma(concentration) - digamma(concentration.sum(axis=-1, keepdims=True))


def dirichlet_kl_divergence(concentration: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute KL(Dirichlet(row) || Dirichlet(prior)) for each row."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_beta(values: np.ndarray) -> np.ndarray:
        return log_gamma(values).sum(axis=-1) - log_gamma(values.sum(axis=-1))

    cross_term = ((concentration - prior) * expected_log(concentration)).sum(axis=-1)
    return log_beta(prior) - log_beta(concentration) + cross_term


class Topics(TypedDict):
    """Model parameters sent to Spark tasks. A plain dict, so it unpickles without this package."""

    masses: np.ndarray
    total_masses: np.ndarray
    doc_prior: np.ndarray


class Posterior:
    """The variational topic posterior for a batch of documents, and quantities derived from it."""

    def __init__(self, bags: BagOfWordsBatch, topics: Topics) -> None:
        self._affinity = (
            topics["masses"].take(bags.terms, axis=0).astype(float, copy=False)
        )
        self._log_scale = np.empty(len(bags.terms))
        log_totals = digamma(topics["total_masses"])
        # Process in chunks, because digamma holds about eight arrays the size of its input.
        for rows in find_equal_runs(
            np.arange(len(bags.terms)) * 8 * len(log_totals) // WORKING_SET_CELLS
        ):
            log_affinity = digamma(self._affinity[rows]) - log_totals
            # Dividing a term's affinities by their maximum leaves its responsibilities unchanged.
            self._log_scale[rows] = row_max = log_affinity.max(axis=1)
            self._affinity[rows] = np.exp(log_affinity - row_max[:, None]) + MIN_FACTOR
        self._prior = topics["doc_prior"]
        self.bags = bags
        self.has_signal = bags.sum_by_document(bags.weights) > 0
        self.concentration = _fit_concentration(bags, self._affinity, self._prior)

    def mixtures(self) -> np.ndarray:
        """Return document-topic proportions; all zeros for a document with no positive feature."""
        proportions = self.concentration / self.concentration.sum(axis=1, keepdims=True)
        return proportions * self.has_signal[:, None]

    def responsibilities(self) -> np.ndarray:
        """Return the topic distribution of each document-term entry, shaped (entries, topics)."""
        factors = np.repeat(
            _topic_factors(self.concentration), self.bags.lengths, axis=0
        )
        affinities = self._affinity[self.bags.places] * factors
        return affinities / affinities.sum(axis=1, keepdims=True)

    def term_counts(self) -> np.ndarray:
        """Sum the weighted responsibilities over all documents, shaped (``bags.terms``, topics)."""
        bags = self.bags
        scaled_weights = bags.weights / self._total_affinities()
        topic_sums = [
            np.bincount(
                bags.places,
                scaled_weights * np.repeat(factors, bags.lengths),
                len(bags.terms),
            )
            for factors in _topic_factors(self.concentration).T
        ]
        return self._affinity * np.transpose(topic_sums)

    def bounds(self) -> np.ndarray:
        """Return each document's ELBO contribution, or 0 if it has no positive feature."""
        bags = self.bags
        log_probability = (
            np.log(self._total_affinities())
            + self._log_scale[bags.places]
            - np.repeat(digamma(self.concentration.sum(axis=1)), bags.lengths)
        )
        log_likelihood = bags.sum_by_document(bags.weights * log_probability)
        kl_divergence = dirichlet_kl_divergence(self.concentration, self._prior)
        return np.where(self.has_signal, log_likelihood - kl_divergence, 0.0)

    def _total_affinities(self) -> np.ndarray:
        """Return each entry's dot product of term affinities and document topic factors."""
        bags = self.bags
        factors = _topic_factors(self.concentration)
        totals = np.empty(len(bags.places))
        for documents in _split_working_sets(bags, bags.lengths > 0, len(self._prior)):
            for rows, entries, is_entry, affinity in _iter_padded_stacks(
                bags, documents, self._affinity
            ):
                sums = affinity @ factors[documents[rows], :, None]
                totals[entries[is_entry]] = sums[is_entry, 0]
        return totals


def _topic_factors(concentration: np.ndarray) -> np.ndarray:
    return exp_digamma(concentration) + MIN_FACTOR


def _split_working_sets(
    bags: BagOfWordsBatch, doc_mask: np.ndarray, num_topics: int
) -> list[np.ndarray]:
    """Sort selected documents by width and split into sets of about WORKING_SET_CELLS cells."""
    documents = np.flatnonzero(doc_mask)
    documents = documents[np.argsort(bags.widths[documents], kind="stable")]
    cumulative_cells = np.cumsum(bags.widths[documents]) * num_topics
    return [
        documents[rows]
        for rows in find_equal_runs(cumulative_cells // WORKING_SET_CELLS)
    ]


def _iter_padded_stacks(
    bags: BagOfWordsBatch, documents: np.ndarray, term_affinity: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the rows, ``bags.padded`` arrays and affinities per run of equal-width documents."""
    for rows in find_equal_runs(bags.widths[documents]):
        entries, is_entry = bags.padded(documents[rows])
        yield rows, entries, is_entry, term_affinity.take(bags.places[entries], axis=0)


def _optimize_memory_layout(affinity: np.ndarray) -> np.ndarray:
    """Make the longer matrix axis contiguous in memory to speed up repeated multiplication."""
    _, width, num_topics = affinity.shape
    return (
        affinity.swapaxes(1, 2).copy().swapaxes(1, 2)
        if width > num_topics
        else affinity
    )


def _fit_concentration(
    bags: BagOfWordsBatch, term_affinity: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit each document's Dirichlet parameters, iterating from 1 until converged to TOLERANCE.

    Iterations are memory-bound, so each small working set runs many of them before the next set
    is processed. Unconverged documents are then regrouped into full sets.
    """
    active = bags.lengths > 0
    result = np.where(active[:, None], 1.0, prior)
    while active.any():
        for documents in _split_working_sets(bags, active, len(prior)):
            result[documents], active[documents] = _iterate_working_set(
                bags, documents, result[documents], term_affinity, prior
            )
    return result


def _iterate_working_set(
    bags: BagOfWordsBatch,
    documents: np.ndarray,
    current: np.ndarray,
    term_affinity: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the set needs regrouping; return its parameters and the unconverged mask."""
    stacks = [
        (
            rows,
            _optimize_memory_layout(affinity),
            (bags.weights[entries] * is_entry)[:, :, None],
        )
        for rows, entries, is_entry, affinity in _iter_padded_stacks(
            bags, documents, term_affinity
        )
    ]
    priors = np.tile(prior, (len(documents), 1))
    result = np.empty_like(current)
    active = np.ones(len(documents), dtype=bool)
    while np.count_nonzero(active) > REGROUP_SHARE * len(documents):
        factors = _topic_factors(current)
        updated = np.empty_like(current)
        for rows, affinity, weights in stacks:
            scaled_weights = weights / (affinity @ factors[rows, :, None])
            np.matmul(scaled_weights.swapaxes(1, 2), affinity, out=updated[rows, None])
        updated *= factors
        updated += priors
        above_tolerance = np.einsum(
            "dt->d", np.abs(updated - current)
        ) > TOLERANCE * len(prior)
        converged = active & ~above_tolerance
        if np.count_nonzero(converged):
            result[converged] = updated[converged]
            active &= above_tolerance
        current = updated
    result[active] = current[active]
    return result, active
