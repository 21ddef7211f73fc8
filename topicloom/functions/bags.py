"""Executor-side conversion of sparse bag-of-words features between Arrow and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The Spark type of a document's features: parallel arrays in ascending term_id order.
FEATURES_TYPE = "struct<term_ids:array<int>,counts:array<int>,weights:array<double>>"
# Entries per slice: large enough to batch the inference passes of the few slow-converging documents.
SLICE_ENTRIES = 1 << 19
# Smaller slice size for operations on (entries, topics) arrays, to keep them to a few megabytes.
SHORT_SLICE_ENTRIES = 1 << 16


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a matrix with one row per list. Each must have ``width`` values."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def encode_tokens(tokens: pa.Array, terms: pa.Array, idf: np.ndarray) -> pa.StructArray:
    """Encode token lists as ``FEATURES_TYPE`` values, ignoring out-of-vocabulary tokens."""
    term_ids = (
        pc.index_in(pc.list_flatten(tokens), value_set=terms).fill_null(-1).to_numpy()
    )
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
    doc_indices = np.repeat(np.arange(len(tokens), dtype=np.int64), lengths)
    stride = max(len(terms), 1)
    keys, counts = np.unique(
        (doc_indices * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    doc_indices, term_ids = np.divmod(keys, stride)
    return build_weighted_features(
        np.bincount(doc_indices, minlength=len(tokens)), term_ids, counts, idf
    )


def build_weighted_features(
    lengths: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> pa.StructArray:
    """Build ``FEATURES_TYPE`` values from flat term ids and counts, split by ``lengths``."""
    columns = (
        term_ids.astype(np.int32),
        counts.astype(np.int32),
        counts * idf[term_ids],
    )
    return pa.StructArray.from_arrays(
        [to_list_array(lengths, values) for values in columns],
        ["term_ids", "counts", "weights"],
    )


class BagOfWordsBatch:
    """Sparse features for a batch of documents. An entry is a distinct (document, term) pair.

    Attributes:
        lengths, starts: The entry count and start offset of each document.
        widths: Padded lengths, rounded up to a few bucket sizes so that documents can be stacked.
        terms: The distinct term ids in the batch.
        places, counts, weights: Each entry's index into ``terms``, term count and weight.
    """

    def __init__(self, features: pa.StructArray) -> None:
        term_ids = features.field("term_ids")
        self.lengths = pc.list_value_length(term_ids).to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        pad_multiple = 1 << np.maximum(np.frexp(self.lengths)[1] - 2, 3)
        self.widths = -(-self.lengths // pad_multiple) * pad_multiple
        encoded = term_ids.flatten().dictionary_encode()
        self.terms = encoded.dictionary.to_numpy()
        self.places = encoded.indices.to_numpy().astype(np.intp)
        self.counts = features.field("counts").flatten().to_numpy()
        self.weights = features.field("weights").flatten().to_numpy()

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by document."""
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(doc_indices, values, len(self.lengths)).astype(float)

    def padded(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return padded rows of entry indices and a non-padding mask for equal-width documents."""
        columns = np.arange(self.widths[documents[0]])
        lengths = self.lengths[documents, None]
        return (
            self.starts[documents, None] + np.minimum(columns, lengths - 1),
            columns < lengths,
        )


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    splits = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(*span)
        for span in pairwise([0, *splits.tolist(), len(values)])
        if len(values)
    ]


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with the indices where it occurs, both in ascending order."""
    order = np.argsort(values, kind="stable")
    for run in find_equal_runs(values[order]):
        yield int(values[order[run.start]]), order[run]


def iter_bag_slices(
    features: pa.StructArray, slice_size: int | None = None
) -> Iterator[BagOfWordsBatch]:
    """Yield consecutive batches of about ``slice_size`` entries without splitting documents.

    ``slice_size`` defaults to ``SLICE_ENTRIES``.
    """
    end_offsets = np.cumsum(pc.list_value_length(features.field("term_ids")).to_numpy())
    splits = np.flatnonzero(np.diff(end_offsets // (slice_size or SLICE_ENTRIES))) + 1
    for start, stop in pairwise([0, *splits, len(features)]):
        yield BagOfWordsBatch(features.slice(start, stop - start))
