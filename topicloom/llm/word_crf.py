"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001).

A word's score for a language is the sum of learned weights for its prefixes, its suffixes, its byte
n-grams and its entry in a lexicon. Learned transition scores join neighbouring words, and the
forward-backward algorithm gives each word's probabilities. This is the arithmetic of one task.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from topicloom.llm.batches import (
    byte_view,
    lengths_to_offsets,
    ragged_indices,
    utf8_bytes,
)

AFFIX_BYTES = (1, 2, 3, 4, 6)
NGRAM_BYTES = (2, 3, 4)
# An odd number that spreads a feature's bytes over the high bits of their product.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Added to every emission, so that no path's probability can underflow to zero.
MIN_EMISSION = 1e-12


class EncodedTexts(NamedTuple):
    """The words of some texts: the distinct ones, and each text as numbers into those."""

    distinct: pa.Array
    numbers: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """A word is a run without white space that has a letter, cut down to its lower-case ones."""
        pieces = pc.utf8_split_whitespace(texts.fill_null(""))
        coded = pieces.flatten().dictionary_encode()
        letters = pc.replace_substring_regex(
            pc.utf8_lower(coded.dictionary), r"[^\pL\pM]+", ""
        )
        cleaned = pc.if_else(pc.match_substring_regex(letters, r"\pL"), letters, None)
        cleaned = cleaned.dictionary_encode()
        numbers = cleaned.indices.fill_null(-1).to_numpy()[coded.indices.to_numpy()]
        bounds = lengths_to_offsets(numbers >= 0)[
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        ]
        return cls(cleaned.dictionary, numbers[numbers >= 0], np.diff(bounds))


class SparseFeatures(NamedTuple):
    """A sparse matrix of distinct words by hashed features."""

    words: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    num_words: int

    @classmethod
    def of(cls, distinct: pa.Array, bits: int) -> SparseFeatures:
        """N-grams are scaled down in long words, which would otherwise outvote a whole sentence."""
        data, offsets = byte_view(distinct)
        lengths = np.diff(offsets)
        own = np.arange(len(distinct))
        eight_bytes = np.ndarray(len(data), "<u8", data.tobytes() + bytes(7), strides=1)
        owners, places = ragged_indices(lengths)
        left = lengths[owners] - places

        def pieces(starts: np.ndarray, size: int) -> np.ndarray:
            return eight_bytes[starts] & np.uint64((1 << 8 * size) - 1)

        lexicon = np.fromiter(map(xxh3_64_intdigest, utf8_bytes(distinct)), np.uint64)
        families = [(own, lexicon, np.ones(len(own)))]
        for size in AFFIX_BYTES:
            fits = np.flatnonzero(lengths >= size)
            for starts in (offsets[fits], offsets[fits + 1] - size):
                families.append((fits, pieces(starts, size), np.full(len(fits), 0.5)))
        damping = 1 / np.sqrt(lengths)
        for size in NGRAM_BYTES:
            starts = np.flatnonzero(left >= size)
            families.append(
                (owners[starts], pieces(starts, size), damping[owners[starts]])
            )
        words, keys, values = zip(*families)
        salted = np.concatenate(
            [key << 8 | np.uint64(kind) for kind, key in enumerate(keys)]
        )
        columns = (salted * HASH_MULTIPLIER >> np.uint64(64 - bits)).astype(np.intp)
        return cls(np.concatenate(words), columns, np.concatenate(values), len(own))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Words by languages."""
        sums = (np.bincount(self.words, w[self.columns] * self.values) for w in weights)
        return np.column_stack(list(sums)).reshape(self.num_words, len(weights))

    def gradient(self, by_score: np.ndarray, width: int) -> np.ndarray:
        """Carry a gradient with respect to ``scores`` back to the weights."""
        return np.array(
            [
                np.bincount(self.columns, g[self.words] * self.values, width)
                for g in by_score.T
            ]
        )


class WordCrf(NamedTuple):
    """The languages, their weights by hashed feature, and the score of each step between two."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, languages: tuple[str, ...], bits: int) -> WordCrf:
        count = len(languages)
        return cls(
            languages,
            np.zeros((count, 1 << bits), np.float32),
            np.zeros((count, count)),
        )

    def features(self, distinct: pa.Array) -> SparseFeatures:
        return SparseFeatures.of(distinct, self.weights.shape[1].bit_length() - 1)

    def marginals(self, words: EncodedTexts) -> np.ndarray:
        """The probability of each language for each word in its text."""
        scores = self.features(words.distinct).scores(self.weights)
        return forward_backward(
            scores, self.transitions, words.numbers, words.per_text
        )[0]

    def gradients(
        self, words: EncodedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """How the log-likelihood of the words' ``labels`` rises with each weight and transition."""
        features = self.features(words.distinct)
        count = len(self.languages)
        marginals, expected_steps = forward_backward(
            features.scores(self.weights),
            self.transitions,
            words.numbers,
            words.per_text,
        )
        by_score = np.zeros((features.num_words, count))
        np.add.at(by_score, words.numbers, np.eye(count)[labels] - marginals)
        later = np.flatnonzero(ragged_indices(words.per_text)[1])
        steps = np.bincount(
            labels[later - 1] * count + labels[later], minlength=count**2
        )
        by_transition = steps.reshape(count, count) - expected_steps
        return features.gradient(by_score, self.weights.shape[1]), by_transition


def forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    numbers: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and how often each transition is expected in all.

    All texts advance together, one word at a time, with the longest first so that the unfinished
    ones are always at the front.

    Args:
        scores: Distinct words by labels.
        numbers, lengths: The texts, end to end, as rows of ``scores``, and the words in each.
    """
    texts, places = ragged_indices(lengths)
    bounds = lengths_to_offsets(np.bincount(places))
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed = bounds[places] + rank[texts]
    in_step_order = np.empty_like(numbers)
    in_step_order[packed] = numbers
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)) + MIN_EMISSION
    emissions = emissions.astype(np.float32).take(in_step_order, axis=0)
    moves = np.exp(transitions - transitions.max()).astype(np.float32)
    ones = np.ones_like(moves)
    steps = list(pairwise(pairwise(bounds.tolist())))

    forward = emissions / (emissions @ ones)
    for (before, _), (start, end) in steps:
        reached = forward[before : before + end - start] @ moves * emissions[start:end]
        totals = reached @ ones
        forward[start:end] = reached / totals
        emissions[start:end] /= totals

    backward = np.ones_like(forward)
    expected = np.zeros_like(transitions)
    for (before, _), (start, end) in reversed(steps):
        earlier = slice(before, before + end - start)
        ahead = emissions[start:end] * backward[start:end]
        backward[earlier] = ahead @ moves.T
        expected += forward[earlier].T @ ahead
    forward *= backward
    return (forward / (forward @ ones)).take(packed, axis=0), expected * moves
