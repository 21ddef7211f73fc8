"""Deduplication of long substrings using a suffix array built by prefix-free parsing.

1. Split each text into phrases at rolling-hash triggers.
2. Sort the parse suffixes by fingerprint. This resolves most phrases immediately: either the text
   after the phrase is unique, or the phrase is duplicated along with its full context.
3. Sort the unresolved parse suffixes by their bytes. For each block of this suffix array, a task
   builds the suffix array of the phrase dictionary and combines the two into corpus suffix order,
   where equal substrings are adjacent.
4. Match substrings that may have duplicates across a block boundary by digest.

Both sorts are range-partitioned and only adjacent rows are compared, which avoids skew: a passage
shared by a third of the corpus is spread over as many tasks as its rows fill. Suffixes are sorted
only up to the minimum length, and those known to be unique or fully duplicated are never shuffled
as raw bytes.

Word-level duplicates are found with the same steps, after encoding each word as a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from topicloom.llm import prefix_free
from topicloom.llm.batches import (
    lengths_to_offsets,
    run_starts,
    slice_batches,
    utf8_bytes,
)
from topicloom.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, keyed_texts, decode_null_id
from topicloom.plans.layout import get_shuffle_partitions
from topicloom.plans.storage import ScratchSpace, store

Batches = Iterator[pa.RecordBatch]
SymbolEncoder = Callable[[pa.Array], list[bytes]]

BLOCK_BYTES = 1 << 20
MAX_STRINGS_PER_SHARD = 1 << 20
WORD_BYTES = 8
MIN_PASSAGE_WORDS = prefix_free.MIN_REPEAT_LENGTH // WORD_BYTES
SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, end long"
PARSE_SCHEMA = f"{SPAN_SCHEMA}, trigger long, core long, context long"
RESOLVED_CONTEXT_SCHEMA = f"{SPAN_SCHEMA}, trigger long, is_open boolean"
EXCERPT_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, phrase binary, parse_suffix binary"
BLOCK_SCHEMA = f"repeat struct<{SPAN_SCHEMA}>, shard long, strings binary"
SPAN_ARRAY_TYPE = "array<struct<start long, end long>>"
DEDUPLICATED_SCHEMA = f"id long, n_bytes long, spans {SPAN_ARRAY_TYPE}, kept binary"
BOUNDARY_STRING_DTYPE = np.dtype(
    [("digest", "S16"), ("id", "i8"), ("text_hash", "i8"), ("start", "i8")]
)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never span document boundaries. Null text is treated as empty, and long texts are not
    truncated. Identical rows count as duplicates of each other. Null ids are preserved, and other
    columns are ignored.

    Args:
        passage_words: If set, also report (but do not remove) duplicate sequences of this many
            words, regardless of byte length. Words are split on ASCII whitespace. This requires
            a second search of the corpus.

    Returns:
        One row per input row with its id, ``n_bytes``, ``spans`` (the merged removed spans as byte
        offsets, end exclusive) and ``kept``. ``kept`` is binary because a span may end inside a
        multi-byte character. If ``passage_words`` is set, ``passages`` holds the merged duplicate
        spans of the input text as word offsets, end exclusive.
    """
    if min_length < prefix_free.MIN_REPEAT_LENGTH:
        raise ValueError(f"min_length must be at least {prefix_free.MIN_REPEAT_LENGTH}")
    if passage_words is not None and passage_words < MIN_PASSAGE_WORDS:
        raise ValueError(f"passage_words must be at least {MIN_PASSAGE_WORDS}")
    texts = keyed_texts(documents, id_column, text_column)

    def find_document_spans(
        alias: str, spell: SymbolEncoder, unit: int, min_units: int
    ) -> DataFrame:
        with ScratchSpace(documents.sparkSession) as scratch:
            spans = _find_duplicate_spans(texts, spell, unit, min_units * unit, scratch)
            span_list = F.collect_list(_align_span_to_units(unit)).alias(alias)
            return store(spans.groupBy(*ROW_KEY).agg(span_list))

    annotated = texts.join(
        find_document_spans("repeats", utf8_bytes, 1, min_length), ROW_KEY, "left"
    )
    schema = DEDUPLICATED_SCHEMA
    if passage_words is not None:
        word_spans = find_document_spans(
            "word_repeats", _hash_words, WORD_BYTES, passage_words
        )
        annotated = annotated.join(word_spans, ROW_KEY, "left")
        schema = f"{schema}, passages {SPAN_ARRAY_TYPE}"
    deduplicated = annotated.mapInArrow(_remove_spans, schema)
    return deduplicated.select(
        decode_null_id().alias(id_column), *deduplicated.columns[1:]
    )


def _hash_words(texts: pa.Array) -> list[bytes]:
    return [b"".join(map(xxh3_64_digest, text.split())) for text in utf8_bytes(texts)]


def _align_span_to_units(unit: int) -> Column:
    """Convert a byte span to units of ``unit`` bytes, rounding inwards before spans are merged.

    Hashes of different words may share a prefix or suffix, so a span can extend into an adjacent
    word.
    """
    start = F.expr(f"(start + {unit - 1}) div {unit}")
    end = F.expr(f"`end` div {unit}")
    return F.struct(start.alias("start"), end.alias("end"))


def _find_duplicate_spans(
    texts: DataFrame,
    spell: SymbolEncoder,
    unit: int,
    min_length: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return possibly overlapping byte spans whose complete units cover exactly the duplicates.

    ``spell`` encodes each byte or word of a text as one unit of ``unit`` bytes.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)

    def range_sort(df: DataFrame, *columns: str) -> DataFrame:
        sort_keys = [*columns, *ROW_KEY, "start"]
        return df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )

    # Materialize the input, since range partitioning reads it twice (first to sample it).
    phrases = scratch.store(
        texts.mapInArrow(partial(_parse_phrases, spell, min_length), PARSE_SCHEMA)
    )
    contexts = scratch.store(
        range_sort(phrases, "core", "context").mapInArrow(
            _resolve_contexts, RESOLVED_CONTEXT_SCHEMA
        )
    )

    excerpt_spans = F.collect_list(F.struct("start", "trigger", "end")).alias("wanted")
    unresolved = texts.join(
        contexts.filter("is_open").groupBy(*ROW_KEY).agg(excerpt_spans), ROW_KEY
    )
    excerpts = scratch.store(
        unresolved.mapInArrow(partial(_extract_excerpts, spell), EXCERPT_SCHEMA)
    )

    max_strings = excerpts.count() * prefix_free.trigger_gap(min_length)
    num_shards = num_partitions + max_strings // MAX_STRINGS_PER_SHARD
    search_blocks = partial(_find_block_duplicates, unit, min_length, num_shards)
    block_results = scratch.store(
        range_sort(excerpts, "parse_suffix").mapInArrow(search_blocks, BLOCK_SCHEMA)
    )

    boundary_strings = block_results.filter(F.col("shard").isNotNull()).select(
        "shard", "strings"
    )
    return (
        contexts.filter("NOT is_open")
        .select(*SPAN_COLUMNS)
        .union(block_results.filter(F.col("repeat").isNotNull()).select("repeat.*"))
        .union(_find_cross_block_duplicates(boundary_strings, min_length))
    )


def _parse_phrases(spell: SymbolEncoder, min_length: int, batches: Batches) -> Batches:
    """Parse texts into one row per phrase, each with two fingerprints.

    ``core`` hashes the prefix of the next parse suffix that is shared by every substring starting
    in the phrase. ``context`` hashes the full range of those substrings, ``start`` to ``end``.
    """
    core_length = min_length - prefix_free.trigger_gap(min_length) + 1
    for batch in slice_batches(batches):
        texts = spell(batch["text"])
        starts, triggers = zip(*(prefix_free.parse(text, min_length) for text in texts))
        rows = np.repeat(
            np.arange(len(texts)), [len(phrase_starts) for phrase_starts in starts]
        )
        start = np.concatenate(starts)
        trigger = np.concatenate(triggers)
        offsets = lengths_to_offsets([len(text) for text in texts])
        buffer = b"".join(texts)
        end = np.minimum(trigger + min_length, np.diff(offsets)[rows])
        base = offsets[rows]
        yield _with_row_keys(
            batch,
            rows,
            start=start,
            end=end,
            trigger=trigger,
            core=_compute_fingerprints(
                buffer, base + trigger, base + trigger + core_length
            ),
            context=_compute_fingerprints(buffer, base + start, base + end),
        )


def _resolve_contexts(batches: Batches) -> Batches:
    """Yield the fully duplicated and the unresolved contexts from the sorted parse.

    A context is unresolved (``is_open``) if it is adjacent to a different context with the same
    core, or lies at a batch boundary.
    """
    for batch in filter(len, batches):
        start, end, trigger = (
            batch[name].to_numpy() for name in ("start", "end", "trigger")
        )
        same_core, same_context, same_id, same_text = (
            np.diff(batch[name].to_numpy()) == 0
            for name in ("core", "context", *ROW_KEY)
        )
        is_duplicate = _holds_for_either_neighbour(
            same_core & same_context, beyond=False
        )
        overlaps = (
            same_core & same_context & same_id & same_text & (start[1:] <= end[:-1])
        )
        unresolved = np.flatnonzero(
            _holds_for_either_neighbour(same_core & ~same_context, beyond=True)
        )
        first = np.append(
            unresolved, np.flatnonzero(is_duplicate & np.append(True, ~overlaps))
        )
        last = np.append(
            unresolved, np.flatnonzero(is_duplicate & np.append(~overlaps, True))
        )
        yield _with_row_keys(
            batch,
            first,
            start=start[first],
            end=end[last],
            trigger=trigger[first],
            is_open=np.arange(len(first)) < len(unresolved),
        )


def _extract_excerpts(spell: SymbolEncoder, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        texts = spell(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        start, trigger, end = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        yield _with_row_keys(
            batch,
            rows,
            start=start,
            phrase=[texts[row][a:b] for row, a, b in zip(rows, start, trigger)],
            parse_suffix=[texts[row][a:b] for row, a, b in zip(rows, trigger, end)],
        )


def _find_block_duplicates(
    unit: int, min_length: int, shards: int, batches: Batches
) -> Batches:
    """Yield each block's duplicate spans, then its distinct boundary substrings packed by shard."""
    for block in slice_batches(batches, "parse_suffix", BLOCK_BYTES):
        phrases, suffixes = (
            block["phrase"].to_pylist(),
            block["parse_suffix"].to_pylist(),
        )
        suffix_array = prefix_free.build_suffix_array_block(
            phrases, suffixes, min_length
        )
        strings = np.zeros(len(suffix_array.rows), BOUNDARY_STRING_DTYPE)
        for name in (*ROW_KEY, "start"):
            strings[name] = block[name].to_numpy()[suffix_array.rows]
        strings["start"] += suffix_array.offsets
        is_aligned = strings["start"] % unit == 0

        is_duplicate = is_aligned & (
            suffix_array.matches_previous | np.roll(suffix_array.matches_previous, -1)
        )
        spans = _strings_to_spans(strings[is_duplicate], min_length).to_struct_array()
        make_nulls = partial(pa.nulls, len(spans))
        yield pa.record_batch(
            {
                "repeat": spans,
                "shard": make_nulls(pa.int64()),
                "strings": make_nulls(pa.binary()),
            }
        )

        is_boundary = (
            is_aligned & suffix_array.reaches_edge & ~suffix_array.matches_previous
        )
        strings = strings[is_boundary]
        strings["digest"] = [
            xxh3_128_digest((phrases[row][offset:] + suffixes[row])[:min_length])
            for row, offset in zip(
                suffix_array.rows[is_boundary].tolist(),
                suffix_array.offsets[is_boundary].tolist(),
            )
        ]
        shard_ids = strings["digest"].copy().view(np.int64)[::2] % shards
        shard_order = np.argsort(shard_ids)
        shard_starts = run_starts(shard_ids[shard_order])
        packed = [
            part.tobytes() for part in np.split(strings[shard_order], shard_starts)[1:]
        ]
        yield pa.record_batch(
            {
                "repeat": pa.nulls(len(packed), spans.type),
                "shard": shard_ids[shard_order][shard_starts],
                "strings": pa.array(packed, pa.binary()),
            }
        )


def _find_cross_block_duplicates(
    boundary_strings: DataFrame, min_length: int
) -> DataFrame:
    """Return the spans of substrings emitted by more than one block.

    Each block emits a given substring only once, which avoids hot keys.
    """

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        strings = np.frombuffer(
            b"".join(shard["strings"].to_pylist()), BOUNDARY_STRING_DTYPE
        )
        _, inverse, counts = np.unique(
            strings["digest"], return_inverse=True, return_counts=True
        )
        return pa.table(_strings_to_spans(strings[counts[inverse] > 1], min_length))

    return boundary_strings.groupBy("shard").applyInArrow(
        find_shard_duplicates, SPAN_SCHEMA
    )


def _strings_to_spans(strings: np.ndarray, min_length: int) -> pa.RecordBatch:
    """Convert substring occurrences to byte spans, merging those that overlap."""
    strings = strings[np.lexsort([strings[name] for name in ("start", *ROW_KEY)])]
    start = strings["start"]
    run_ids = np.cumsum(np.diff(start, prepend=0) > min_length)
    first = run_starts(strings["id"], strings["text_hash"], run_ids)
    last = np.append(first, len(strings))[1:] - 1
    columns = {name: strings[name][first] for name in (*ROW_KEY, "start")}
    return pa.record_batch({**columns, "end": start[last] + min_length})


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        texts = utf8_bytes(batch["text"])
        spans_by_row = _merge_spans_by_row(batch["repeats"])
        deduplicated_texts = [
            b"".join(
                text[a:b] for a, b in zip([0, *spans[:, 1]], [*spans[:, 0], len(text)])
            )
            for text, spans in zip(texts, spans_by_row)
        ]
        columns = {
            "id": batch["id"],
            "n_bytes": [len(text) for text in texts],
            "spans": _to_span_lists(spans_by_row),
            "kept": deduplicated_texts,
        }
        if "word_repeats" in batch.schema.names:
            columns["passages"] = _to_span_lists(
                _merge_spans_by_row(batch["word_repeats"])
            )
        yield pa.record_batch(columns)


def _merge_spans_by_row(span_lists: pa.ListArray) -> list[np.ndarray]:
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    offsets = lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    return [_merge_spans(starts[a:b], ends[a:b]) for a, b in zip(offsets, offsets[1:])]


def _to_span_lists(spans_by_row: list[np.ndarray]) -> pa.ListArray:
    values = pa.StructArray.from_arrays(
        list(np.concatenate(spans_by_row).T), ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(spans) for spans in spans_by_row]), values
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_new_span], ends[np.roll(is_new_span, -1)]])


def _compute_fingerprints(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _holds_for_either_neighbour(pair_mask: np.ndarray, beyond: bool) -> np.ndarray:
    """Flag rows where a pairwise condition holds with the previous or next row."""
    padded = np.concatenate([[beyond], pair_mask, [beyond]])
    return padded[:-1] | padded[1:]


def _with_row_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in ROW_KEY}, **columns}
    )
