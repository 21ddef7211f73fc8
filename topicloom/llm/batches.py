"""Executor-side helpers for Arrow batches and ragged NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``max_bytes`` of text each. Oversized texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    return pairwise([*run_starts(slice_ids).tolist(), len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound per-task memory usage."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], max_bytes):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and its row offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each group of a partition sorted by integer keys, with low per-group overhead."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*run_starts(*columns).tolist(), len(batch)]):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for _, runs in groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in runs])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position within that list."""
    parent_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_ids,
        np.arange(len(parent_ids)) - lengths_to_offsets(lengths)[parent_ids],
    )
