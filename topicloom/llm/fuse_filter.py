"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

Each key maps to one slot in each of three consecutive segments of a byte table, and the three bytes
XOR to its fingerprint. There are no false negatives, and the false positive rate is 1 in 256.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

ARITY = 3
MAX_SEGMENT_BITS = 18
# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    table: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter, ignoring duplicate keys. Retry with a new seed if peeling fails."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for arity 3.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(ARITY, math.ceil(capacity / segment_length))
        for seed in count():
            empty_filter = cls(
                seed, segment_length, bytes(num_segments * segment_length)
            )
            slots, fingerprints = empty_filter._locate(keys)
            rounds = _peel(slots, len(empty_filter.table))
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        table = np.zeros(len(empty_filter.table), np.uint8)
        for peeled, assigned_slots in reversed(rounds):
            table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                table[slots[:, peeled]]
            )
        return empty_filter._replace(table=table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.table, np.uint8)[slots])
            == fingerprints
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' slot indices, with shape (3, len(keys)), and their fingerprints."""
        hashes = _mix_hash(
            keys.astype(np.uint64) ^ _mix_hash(np.array([self.seed], np.uint64))
        )
        bits = _mix_hash(hashes)
        first_segment = hashes % (len(self.table) // self.segment_length - ARITY + 1)
        slots = [
            (first_segment + i) * self.segment_length
            + (bits >> (MAX_SEGMENT_BITS * i)) % self.segment_length
            for i in range(ARITY)
        ]
        return np.array(slots, np.int64), (bits >> 56).astype(np.uint8)


def _peel(slots: np.ndarray, table_size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys with a singleton slot, returning (key indices, slots) per round."""
    slot_counts = np.bincount(slots.ravel(), minlength=table_size)
    key_sums = np.zeros(table_size, np.int64)
    np.add.at(key_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), ARITY))
    rounds = []
    singletons = np.flatnonzero(slot_counts == 1)
    while len(singletons):
        peeled, first_indices = np.unique(key_sums[singletons], return_index=True)
        rounds.append((peeled, singletons[first_indices]))
        peeled_slots = slots[:, peeled].ravel()
        np.subtract.at(slot_counts, peeled_slots, 1)
        np.subtract.at(key_sums, peeled_slots, np.tile(peeled, ARITY))
        singletons = peeled_slots[slot_counts[peeled_slots] == 1]
    return rounds


def _mix_hash(values: np.ndarray) -> np.ndarray:
    increment, multiplier_1, multiplier_2 = map(np.uint64, SPLITMIX)
    values = values + increment
    values = (values ^ values >> 30) * multiplier_1
    values = (values ^ values >> 27) * multiplier_2
    return values ^ values >> 31
