"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines are within one edit if and only if they become equal after deleting at most one character
from each at the same position (Bocek, Hunt and Stiller, 2007). A variant is such a position plus the
remaining prefix and suffix. Variants are hashed to join keys, and matches are verified by edit
distance. All lines sharing a key are within one edit, so each is compared only with the earliest.

A line has two variants per character, and almost none of them match. Keys therefore start out
covering ranges of positions, by hashing the prefix and suffix common to all variants in the range.
Only ranges with a shared key are split further, down to single variants, so no match is missed.

The variant count multiplies with each extra edit. For a maximum distance ``k`` above one, a line is
instead split into ``k + 1`` segments, at least one of which is unchanged (Li, Deng, Wang and Feng,
2011). Only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.rows import ROW_KEY, keyed_texts, decode_null_id
from topicloom.plans.layout import prepare_for_skew_join
from topicloom.plans.storage import ScratchSpace, store

# Fan-out of the initial split into ranges, and of each later split of a range with a shared key.
FIRST_SPLIT, LATER_SPLIT = 2, 16
# Edit distance is quadratic, so compute it only within this margin of the edit; the rest must match.
VERIFIED_MARGIN = 8


def remove_repeated_lines(
    documents: DataFrame,
    min_near_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_edits: int = 1,
) -> DataFrame:
    """Remove every line that equals an earlier line or is within ``max_edits`` edits of one.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Lines are ordered by document id, then by position; an earlier line counts as a match
    even if it is itself removed. Blank lines are always kept. Null text is treated as empty, and
    long lines are not truncated. Null ids sort last. Duplicate rows are treated as one document and
    returned once per input row. Other columns are ignored.

    Args:
        min_near_length: Shorter lines are removed only as exact duplicates, since one edit changes
            their meaning. Lines at least this long are also compared with shorter earlier lines.
        max_edits: Maximum number of character insertions, deletions or substitutions. Above one,
            distinct lines that share a segment are compared pairwise, at quadratic cost.

    Returns:
        One row per input row: its id, the deduplicated ``text``, ``n_lines``, and the zero-based
        indices of the removed lines in ``exact_repeats`` and ``near_repeats``.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    texts = keyed_texts(documents, id_column, text_column)
    with ScratchSpace(documents.sparkSession) as scratch:
        duplicates = _find_lines_to_remove(texts, min_near_length, max_edits, scratch)
        duplicates = duplicates.select("place.*", "is_exact")
        duplicates_by_document = store(
            duplicates.groupBy(*ROW_KEY).agg(
                F.collect_set(F.when(F.col("is_exact"), F.col("number"))).alias(
                    "exact"
                ),
                F.collect_set(F.when(~F.col("is_exact"), F.col("number"))).alias(
                    "near"
                ),
            )
        )
    exact, near = (
        F.sort_array(F.coalesce(name, F.array())) for name in ("exact", "near")
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.concat(exact, near)
    )
    return (
        texts.join(duplicates_by_document, ROW_KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            decode_null_id().alias(id_column),
            F.array_join(
                F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
            ).alias("text"),
            F.size("lines").alias("n_lines"),
            exact.alias("exact_repeats"),
            near.alias("near_repeats"),
        )
    )


def _find_lines_to_remove(
    texts: DataFrame, min_near_length: int, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the location (``place``) of every line to remove.

    Exact duplicates are collapsed first so that they do not skew the join keys.
    """
    lines = (
        texts.select(
            *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("number", "raw")
        )
        .select(
            F.struct(*ROW_KEY, "number").alias("place"),
            _trim_line(F.col("raw")).alias("line"),
        )
        .filter(F.col("line") != "")
        .withColumn("length", F.length("line"))
    )
    keys = F.array(
        *(_variant_key(positions) for positions in _initial_variant_ranges())
    )
    is_long_enough = F.col("length") >= min_near_length - max_edits
    keys = F.when(is_long_enough, keys).alias("keys")
    digest = F.unhex(F.md5("line")).alias("digest")
    occurrences = scratch.store(lines.select("place", digest, "length", keys))
    distinct_lines = scratch.store(
        occurrences.groupBy("digest")
        .agg(
            F.min(F.struct("place", "length", "keys")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(
            "digest",
            "copies",
            "first.*",
            F.monotonically_increasing_id().alias("line_id"),
        )
    )
    first_seen = distinct_lines.filter("copies > 1").select(
        "digest", F.col("place").alias("first")
    )
    exact = (
        occurrences.join(first_seen, "digest").filter("place != first").select("place")
    )
    if max_edits == 1:
        near = _find_near_duplicates(distinct_lines, texts, min_near_length, scratch)
    else:
        candidates = scratch.store(
            _with_line_text(distinct_lines.filter(is_long_enough), texts)
        )
        near = _find_near_duplicates_by_segments(candidates, min_near_length, max_edits)
    return exact.withColumn("is_exact", F.lit(True)).union(
        near.withColumn("is_exact", F.lit(False))
    )


def _find_near_duplicates(
    distinct_lines: DataFrame,
    texts: DataFrame,
    min_near_length: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the first ``place`` of each distinct line that is one edit from an earlier line."""
    initial_ranges = distinct_lines.select(
        "line_id", "length", F.posexplode("keys").alias("which", "key")
    )
    positions = F.array(*_initial_variant_ranges())[F.col("which")]
    initial_ranges = initial_ranges.withColumn(
        "deletes", positions["remains"] < F.col("length")
    )
    initial_ranges = initial_ranges.filter(
        (F.col("length") >= min_near_length) | ~F.col("deletes")
    )
    ranges = scratch.store(
        _filter_shared_keys(initial_ranges).select(
            "line_id", "key", positions.alias("positions")
        )
    )
    candidates = scratch.store(
        _with_line_text(distinct_lines.join(ranges, "line_id", "semi"), texts)
    )

    max_width = (
        ranges.agg(F.max(F.expr("positions.last - positions.first + 1"))).first()[0]
        or 1
    )
    while max_width > 1:
        subranges = ranges.join(candidates, "line_id").select(
            "line_id",
            "line",
            "length",
            F.explode(_split_variant_range(F.col("positions"))).alias("positions"),
        )
        keyed_ranges = subranges.select(
            "line_id",
            "positions",
            _variant_key(F.col("positions")).alias("key"),
            F.expr("positions.remains < length").alias("deletes"),
        )
        ranges = _filter_shared_keys(scratch.store(keyed_ranges))
        max_width = math.ceil(max_width / LATER_SPLIT)

    variants = ranges.join(candidates, "line_id").select(
        "key", "positions", "place", "line"
    )
    variants = scratch.store(variants)
    earliest = variants.groupBy("key").agg(
        F.min(F.struct("place", "line")).alias("earliest")
    )
    matches = variants.join(scratch.store(earliest), "key").filter(
        "place > earliest.place"
    )
    matches = matches.filter(F.length("line") >= min_near_length)
    return matches.filter(
        _is_within_one_edit(F.col("line"), F.col("earliest.line"))
    ).select("place")


def _find_near_duplicates_by_segments(
    lines: DataFrame, min_near_length: int, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` edits of an earlier line."""
    num_segments = max_edits + 1
    start = F.expr(f"piece * cut_length div {num_segments}")
    size = F.expr(f"(piece + 1) * cut_length div {num_segments}") - start
    join_key = F.xxhash64(
        "cut_length", "piece", F.substr("line", start + F.col("shift") + 1, size)
    )

    segments = lines.withColumn(
        "piece", F.explode(F.expr(f"sequence(0L, {max_edits})"))
    )
    index = segments.withColumns({"cut_length": F.col("length"), "shift": F.lit(0)})
    index = index.select(join_key.alias("key"), F.col("place").alias("earlier"))
    # Some unchanged segment i is preceded by at most i edits, which bounds the shifts to probe.
    candidate_lengths = F.expr(
        f"sequence(greatest(length - {max_edits}, 1), length + {max_edits})"
    )
    probes = (
        segments.filter(F.col("length") >= min_near_length)
        .withColumn("cut_length", F.explode(candidate_lengths))
        .withColumn("shift", F.explode(F.expr("sequence(-piece, piece)")))
        .filter((start + F.col("shift")).between(0, F.col("length") - size))
        .select(join_key.alias("key"), "place")
    )
    pairs = (
        probes.join(index, "key")
        .filter("place > earlier")
        .select("place", "earlier")
        .distinct()
    )
    return (
        pairs.join(lines, "place")
        .join(lines.selectExpr("place AS earlier", "line AS other"), "earlier")
        .filter(F.levenshtein("line", "other", threshold=max_edits) >= 0)
        .select("place")
    )


def _with_line_text(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text of each distinct line in the document where it first occurs."""
    line_refs = F.collect_list(F.struct("line_id", "place", "length")).alias("wanted")
    by_document = distinct_lines.groupBy(
        *(F.col("place")[key].alias(key) for key in ROW_KEY)
    ).agg(line_refs)

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: ref.withField(
                "line", _trim_line(lines[ref["place"]["number"]])
            ),
        )

    # Wrap the lines in a single-element array so the text is split once instead of once per line.
    resolved = F.transform(F.array(F.split("text", "\n")), attach_text)[0]
    return (
        texts.join(by_document, ROW_KEY)
        .select(F.inline(resolved))
        .dropDuplicates(["line_id"])
    )


def _filter_shared_keys(ranges: DataFrame) -> DataFrame:
    """Keep rows whose key occurs more than once, including at least once as a deletion variant."""
    key_stats = ranges.groupBy("key").agg(
        F.expr("count(*) > 1 AND any(deletes)").alias("recurs")
    )
    return ranges.join(
        prepare_for_skew_join(key_stats.filter("recurs").select("key")), "key", "semi"
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _variant_range(variant_length: Column, first: Column, last: Column) -> Column:
    """Build a struct for variants of a given length with an edit position in ``[first, last]``."""
    fields = {"remains": variant_length, "first": first, "last": last}
    return F.struct(*(value.cast("int").alias(name) for name, value in fields.items()))


def _initial_variant_ranges() -> list[Column]:
    """Return ranges covering all deletion and insertion variants of a line."""
    ranges = []
    for length in (F.col("length") - 1, F.col("length")):
        step = F.ceil((length + 1) / FIRST_SPLIT)
        for i in range(FIRST_SPLIT):
            first, last = i * step, (i + 1) * step - 1
            ranges.append(
                _variant_range(length, F.least(first, length), F.least(last, length))
            )
    return ranges


def _split_variant_range(positions: Column) -> Column:
    first = positions["first"]
    last = positions["last"]
    step = F.ceil((last - first + 1) / LATER_SPLIT).cast("int")
    return F.transform(
        F.sequence(first, last, step),
        lambda start: _variant_range(
            positions["remains"], start, F.least(start + step - 1, last)
        ),
    )


def _variant_key(positions: Column) -> Column:
    """Hash a range with its prefix and suffix. For a single position, this hashes the variant."""
    suffix_len = positions["remains"] - positions["last"]
    return F.xxhash64(
        positions, F.left("line", positions["first"]), F.right("line", suffix_len)
    )


def _is_within_one_edit(line: Column, other: Column) -> Column:
    prefix_len = F.greatest(F.col("positions.first") - VERIFIED_MARGIN, F.lit(0))
    suffix_len = F.greatest(
        F.expr("positions.remains - positions.last") - VERIFIED_MARGIN, F.lit(0)
    )
    edit_windows = (
        F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    return (
        (F.left(line, prefix_len) == F.left(other, prefix_len))
        & (F.right(line, suffix_len) == F.right(other, suffix_len))
        & (F.levenshtein(*edit_windows, threshold=1) >= 0)
    )
