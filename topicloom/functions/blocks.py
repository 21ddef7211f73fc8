"""Serialize models and their batch statistics as Spark rows, one row per block of terms.

Block arrays are stored as binary columns, so Spark copies them with no per-element overhead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_CELLS = 1 << 15
SUMS_SCHEMA = (
    "block long, rows binary, term_counts binary, log_mixtures binary, num_docs long"
)

Batches = Iterator[pa.RecordBatch]


class TermBlock(NamedTuple):
    """A contiguous term range of the model in ``slot``. Block IDs are unique across models."""

    slot: int
    terms: slice
    num_topics: int

    @property
    def shape(self) -> tuple[int, int]:
        return self.terms.stop - self.terms.start, self.num_topics


@dataclass
class BatchStatistics:
    """Mini-batch sufficient statistics over the ``num_docs`` documents with a positive feature."""

    term_counts: np.ndarray
    log_mixtures: np.ndarray
    num_docs: int

    @classmethod
    def empty(cls, shape: tuple[int, int]) -> BatchStatistics:
        return cls(np.zeros(shape), np.zeros(shape[1]), 0)

    def to_row(self, block_id: int, terms: slice = slice(None)) -> pa.RecordBatch:
        """Serialize ``terms`` as a ``SUMS_SCHEMA`` row, omitting terms with all-zero counts."""
        counts = self.term_counts[terms]
        nonzero_rows = np.flatnonzero(counts.any(axis=1)).astype(np.int32)
        return pa.record_batch(
            {
                "block": [block_id],
                "rows": [nonzero_rows.tobytes()],
                "term_counts": [counts[nonzero_rows].tobytes()],
                "log_mixtures": [self.log_mixtures.tobytes()],
                "num_docs": [self.num_docs],
            }
        )

    def add_row(self, row: dict[str, Any]) -> None:
        """Add a ``SUMS_SCHEMA`` row to the statistics of its block."""
        counts = np.frombuffer(row["term_counts"]).reshape(-1, len(self.log_mixtures))
        self.term_counts[np.frombuffer(row["rows"], np.int32)] += counts
        self.log_mixtures += np.frombuffer(row["log_mixtures"])
        self.num_docs += row["num_docs"]


def split_into_blocks(shapes: Iterable[tuple[int, int]]) -> list[TermBlock]:
    """Split models of shape ``(num_terms, num_topics)`` into blocks, ordered by slot and term."""
    blocks = []
    for slot, (num_terms, num_topics) in enumerate(shapes):
        size = max(1, BLOCK_CELLS // num_topics)
        for start in range(0, num_terms, size):
            blocks.append(
                TermBlock(slot, slice(start, min(start + size, num_terms)), num_topics)
            )
    return blocks


def group_blocks_by_slot(blocks: Sequence[TermBlock]) -> list[list[int]]:
    """Return the block IDs of each model."""
    ids_by_slot: dict[int, list[int]] = {}
    for block_id, block in enumerate(blocks):
        ids_by_slot.setdefault(block.slot, []).append(block_id)
    return list(ids_by_slot.values())


def sum_block_statistics(
    batches: Iterable[pa.RecordBatch], blocks: Sequence[TermBlock]
) -> dict[int, BatchStatistics]:
    """Sum ``SUMS_SCHEMA`` rows by block ID. Blocks with no rows are omitted."""
    totals: dict[int, BatchStatistics] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] not in totals:
                totals[row["block"]] = BatchStatistics.empty(blocks[row["block"]].shape)
            totals[row["block"]].add_row(row)
    return totals


def merge_sums(blocks: Sequence[TermBlock], batches: Batches) -> Batches:
    """Return the totals from ``sum_block_statistics`` as ``SUMS_SCHEMA`` rows."""
    return (
        total.to_row(block_id)
        for block_id, total in sum_block_statistics(batches, blocks).items()
    )


def aggregate_model_statistics(
    sums: pa.Table, blocks: Sequence[TermBlock]
) -> list[BatchStatistics]:
    """Aggregate all ``SUMS_SCHEMA`` rows into per-model statistics."""
    totals = sum_block_statistics(sums.to_batches(), blocks)
    statistics = []
    for block_ids in group_blocks_by_slot(blocks):
        parts = [
            totals.get(i) or BatchStatistics.empty(blocks[i].shape) for i in block_ids
        ]
        counts = np.concatenate([part.term_counts for part in parts])
        statistics.append(
            BatchStatistics(counts, parts[0].log_mixtures, parts[0].num_docs)
        )
    return statistics
