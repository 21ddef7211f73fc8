"""Task-local routines for prefix-free parsing (Boucher et al., 2019).

A trigger is a substring whose minimum rolling hash is at its first or last position. Any text, even
a periodic one, has a trigger at least every ``gap`` bytes (Kempa and Kociumaka, 2019), so phrase
length is bounded. A phrase extends through the next trigger, but is stored here without it, as that
trigger also starts the following parse suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from topicloom.llm.batches import lengths_to_offsets, ragged_indices

HASH_BYTES = 8
# The rolling hash reads a window as a base-256 integer and multiplies it by this odd constant.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SCAN_BYTES = 1 << 18
MIN_REPEAT_LENGTH = 3 * HASH_BYTES


class SuffixArrayBlock(NamedTuple):
    """A block of the corpus suffix array, with common-prefix match flags for each suffix.

    Attributes:
        rows, offsets: Index of the phrase in which each suffix starts, and the offset within it.
        matches_previous: Whether the suffix shares a prefix of the minimum length with the
            previous suffix.
        reaches_edge: Whether it could share such a prefix with a suffix in an adjacent block.
    """

    rows: np.ndarray
    offsets: np.ndarray
    matches_previous: np.ndarray
    reaches_edge: np.ndarray


def trigger_gap(min_length: int) -> int:
    """Return the maximum trigger spacing, chosen so every repeat fully contains its first trigger."""
    return min_length // 3


def parse(text: bytes, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and trigger offsets of each phrase in which a repeat could start."""
    gap = trigger_gap(min_length)
    trigger_width = gap + HASH_BYTES
    triggers_by_chunk = [
        start
        + _find_triggers(text[start : start + SCAN_BYTES + trigger_width - 1], gap)
        for start in range(0, len(text) - trigger_width + 1, SCAN_BYTES)
    ]
    bounds = np.concatenate([[-1], *triggers_by_chunk])
    starts, triggers = bounds[:-1] + 1, bounds[1:]
    can_start_repeat = starts + min_length <= len(text)
    return starts[can_start_repeat], triggers[can_start_repeat]


def build_suffix_array_block(
    phrases: Sequence[bytes], parse_suffixes: Sequence[bytes], min_length: int
) -> SuffixArrayBlock:
    """Combine a block of the parse's suffix array with the suffix array of its dictionary.

    A text suffix is a phrase suffix followed by a parse suffix. Phrase suffixes are prefix-free when
    their triggers are included, so suffixes with a long common prefix have the same dictionary rank
    and are ordered by the parse. Suffixes are dropped if their longest common prefix (LCP) with
    both neighbours in the parse is too short to reach ``min_length``.

    Args:
        phrases: The phrase preceding each parse suffix.
        parse_suffixes: Parse suffixes as text, sorted by their first ``min_length`` bytes.
    """
    lcp = _common_prefix_lengths(parse_suffixes, min_length)
    dictionary = {
        phrase: phrase_id for phrase_id, phrase in enumerate(dict.fromkeys(phrases))
    }
    phrase_ids = np.array([dictionary[phrase] for phrase in phrases])
    sizes = np.array([len(phrase) + 1 for phrase in dictionary])

    rows, offsets = ragged_indices(sizes[phrase_ids])
    required_lcp = min_length - (sizes[phrase_ids[rows]] - 1 - offsets)
    can_match = required_lcp <= np.maximum(lcp[:-1], lcp[1:])[rows]
    rows = rows[can_match]
    offsets = offsets[can_match]
    required_lcp = required_lcp[can_match]
    ranks = suffix_ranks(list(dictionary))[
        lengths_to_offsets(sizes)[phrase_ids[rows]] + offsets
    ]

    order = np.argsort(ranks * len(phrases) + rows)
    ranks = ranks[order]
    rows = rows[order]
    offsets = offsets[order]
    required_lcp = required_lcp[order]
    ties = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
    matches_previous = np.zeros(len(rows), dtype=bool)
    matches_previous[ties] = (
        _range_minima(lcp, rows[ties - 1] + 1, rows[ties]) >= required_lcp[ties]
    )
    lcp_with_first = np.minimum.accumulate(lcp[:-1])
    lcp_with_last = np.minimum.accumulate(lcp[:0:-1])[::-1]
    reaches_edge = required_lcp <= np.maximum(lcp_with_first, lcp_with_last)[rows]
    return SuffixArrayBlock(rows, offsets, matches_previous, reaches_edge)


def suffix_ranks(dictionary: Sequence[bytes]) -> np.ndarray:
    """Compute the inverse suffix array of the concatenated phrases, each ending in a sentinel.

    Uses prefix doubling (Manber and Myers, 1993). Equal suffixes get equal ranks.
    """
    sizes = np.array([len(phrase) + 1 for phrase in dictionary])
    sentinel_positions = lengths_to_offsets(sizes)[1:] - 1
    ranks = np.frombuffer(b"\0".join([*dictionary, b""]), np.uint8).astype(np.int64) + 1
    ranks[sentinel_positions] = 0
    positions = np.arange(len(ranks))
    phrase_ends = np.repeat(sentinel_positions, sizes)
    prefix_len = 1
    while prefix_len < sizes.max():
        rank_pairs = (
            ranks << 32 | ranks[np.minimum(positions + prefix_len, phrase_ends)]
        )
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_len *= 2
    return ranks


def _find_triggers(text: bytes, gap: int) -> np.ndarray:
    windows = np.ndarray(len(text) - HASH_BYTES + 1, "<u8", text, strides=1)
    hashes = (windows * HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    minima, width = hashes, 1
    while width <= gap:
        step = min(width, gap + 1 - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return np.flatnonzero((minima == hashes[:-gap]) | (minima == hashes[gap:]))


def _common_prefix_lengths(strings: Sequence[bytes], max_length: int) -> np.ndarray:
    """Return the LCP array of adjacent strings, padded with the first and last strings' lengths."""
    lengths = np.array([len(string) for string in strings])
    matrix = (
        np.array(strings, dtype=f"S{max_length + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, max_length] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return np.concatenate([lengths[:1], lcp, lengths[-1:]])


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[first, last]``."""
    minima, width = values[first], 1
    while len(active := np.flatnonzero(last - first + 1 >= 2 * width)):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        minima[active] = np.minimum(
            values[first[active]], values[last[active] - width + 1]
        )
    return minima
