"""Near-duplicate document clustering using an inverted index of bottom-k sketch values.

1. Compute a sketch for each distinct shingle set, and a posting list for each sketch value.
2. Apply prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): similar documents share many values,
   so they co-occur in one of their shorter posting lists. This prunes boilerplate and most documents.
3. Pick each list's most typical member as its pivot; lists with the same pivot form a neighbourhood.
   Partition it into tiles of bounded size, each including the pivot. Within a tile, sketch overlap
   estimates similarity, full sets verify it, and the task emits only a spanning forest of the links.
4. Compare members that are not connected to the pivot, but whose full sets could still match, with
   the other tiles, so that partitioning loses no links.

The cost of a near-duplicate cluster is therefore linear in its size. Only documents that all fall
just below the threshold need pairwise comparison, and that work is distributed over bounded tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from topicloom.llm.batches import (
    lengths_to_offsets,
    slice_batches,
    iter_sorted_groups,
    utf8_bytes,
)
from topicloom.llm.bottom_k import SimilarityConfig, hash_shingles, link_documents
from topicloom.llm.components import connected_components
from topicloom.llm.rows import ROW_KEY, keyed_texts, decode_null_id
from topicloom.plans.layout import repartition_by_keys, prepare_for_skew_join
from topicloom.plans.storage import ScratchSpace, store

Batches = Iterator[pa.RecordBatch]

# A document with more shingles than this uses multiple units of tile capacity.
SHINGLES_PER_SIZE_UNIT = 1_024
TILES_PER_BATCH = 256
TILE_KEY = ["pivot", "low_part", "high_part"]
SKETCH_SCHEMA = "n_shingles long, set_digest binary, sketch array<long>"
LINKED_SCHEMA = "pivot long, node long, n_shingles long, root long, is_stray boolean"


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_seats: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster similar documents into connected components and mark the smallest id in each as kept.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle. Null or blank texts have no shingles and never match, and long texts
    are not truncated. Null ids sort last. Duplicate rows get the same result, and
    ``rows.filter_kept_documents`` keeps one of them. Other columns are ignored.

    Args:
        tile_seats: Target number of documents compared in one tile. Does not affect the result.

    Returns:
        One row per input row: its id, ``n_shingles``, ``component_id`` (the smallest id in its
        component), ``kept`` and ``text_hash``.
    """
    texts = keyed_texts(documents, id_column, text_column)
    document_key = F.struct(*ROW_KEY)
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = _compute_sketches(texts, similarity, similarity.sketch_size)
        sketches = scratch.store(
            sketches.withColumn("node", F.monotonically_increasing_id())
        )
        distinct_sets = scratch.store(
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min(F.struct(*ROW_KEY, "node", "n_shingles")).alias("first"))
            .select("set_digest", "first.*")
        )
        links = _find_links(
            sketches, distinct_sets, texts, similarity, tile_seats, scratch
        )
        components = distinct_sets.join(
            connected_components(links, scratch), "node", "left"
        )
        components = components.withColumn("root", F.coalesce("root", "node"))
        canonical_keys = prepare_for_skew_join(
            components.groupBy("root").agg(F.min(document_key).alias("keeper"))
        )
        canonical_by_set = components.join(canonical_keys, "root").select(
            "set_digest", "keeper"
        )
        return store(
            sketches.join(canonical_by_set, "set_digest", "left")
            .withColumn("keeper", F.coalesce("keeper", document_key))
            .select(
                decode_null_id().alias(id_column),
                "n_shingles",
                decode_null_id("keeper.id").alias("component_id"),
                (document_key == F.col("keeper")).alias("kept"),
                "text_hash",
            )
        )


def _find_links(
    sketches: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_seats: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find enough verified links to connect the representative nodes of all similar shingle sets."""
    postings = scratch.store(
        _rarest_postings(sketches, distinct_sets, similarity, scratch)
    )
    members = scratch.store(_neighbourhoods(postings))
    member_keys = distinct_sets.join(members, "node", "semi").select(*ROW_KEY, "node")
    contents = (
        texts.join(member_keys, ROW_KEY).select("node", "text").dropDuplicates(["node"])
    )
    contents = scratch.store(contents)

    part_counts = scratch.store(
        members.groupBy("pivot").agg(_parts(_size_units(), tile_seats).alias("parts"))
    )
    hashed_part = F.array(F.pmod(F.xxhash64("node"), F.col("parts")))
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.explode(
        F.when(F.col("node") == F.col("pivot"), all_parts).otherwise(hashed_part)
    )
    tiles = members.join(part_counts, "pivot").withColumn("part", part)
    tiles = tiles.withColumns({"other_part": F.col("part"), "root": F.col("node")})
    links = scratch.store(_link_tiles(tiles, contents, similarity))

    unresolved = part_counts.filter("parts > 1").join(
        links.filter("is_stray"), "pivot", "semi"
    )
    candidates = scratch.store(
        links.filter("node != pivot").join(scratch.store(unresolved), "pivot")
    )
    if not candidates.isEmpty():
        candidates = scratch.store(
            _prune_candidates(candidates, contents, similarity, scratch)
        )
        links = links.union(
            _link_tiles(_unmatched_tiles(candidates, tile_seats), contents, similarity)
        )
    return links.select("node", "root")


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, sketch_size: int | None
) -> DataFrame:
    """Replace ``text`` with the size, digest and sketch of its shingle set.

    The sketch holds the ``sketch_size`` smallest hashes, or all of them if ``sketch_size`` is None.
    """

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = [
                hash_shingles(similarity.shingles(text))
                for text in utf8_bytes(batch["text"])
            ]
            sketches = [hashes[:sketch_size] for hashes in shingle_sets]
            offsets = lengths_to_offsets([len(hashes) for hashes in sketches])
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array([len(hashes) for hashes in shingle_sets])
                )
                .append_column(
                    "set_digest",
                    pa.array([xxh3_128_digest(hashes) for hashes in shingle_sets]),
                )
                .append_column(
                    "sketch",
                    pa.ListArray.from_arrays(offsets, np.concatenate(sketches)),
                )
            )

    passthrough_fields = (
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return texts.mapInArrow(
        sketch_batches, ", ".join([*passthrough_fields, SKETCH_SCHEMA])
    )


def _postings(sketches: DataFrame) -> DataFrame:
    return sketches.select("node", F.explode("sketch").alias("value"))


def _rarest_postings(
    sketches: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply the prefix filter: keep enough of each set's rarest postings that any match shares one.

    ``typicality`` is the mean length of a document's posting lists. Among near-duplicates, it is
    highest for the document with the fewest unique changes.
    """
    postings = _postings(sketches)
    list_lengths = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared_lists = (
        postings.join(scratch.store(list_lengths), "value")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "value"))).alias("lists"),
            F.sum("length").alias("total"),
        )
        .join(distinct_sets, "node")
    )
    k = similarity.sketch_size
    min_percent = similarity.min_percent
    set_size = F.col("n_shingles")
    exact_overlap = F.ceil(set_size * min_percent / 100)
    sampled_overlap = F.least(exact_overlap, F.lit(int(similarity.fewest_hits[k])))
    min_overlap = (
        F.when(100 * set_size <= min_percent * k, exact_overlap)
        .otherwise(sampled_overlap)
        .cast("int")
    )
    prefix = F.slice(
        "lists.value", 1, F.greatest(F.size("lists") - min_overlap + 1, F.lit(0))
    )
    typicality = (F.col("total") / F.least(set_size, F.lit(k))).alias("typicality")
    return shared_lists.select(
        "node", "n_shingles", typicality, F.explode(prefix).alias("value")
    )


def _neighbourhoods(postings: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``node``, itself included, in the posting lists it represents."""
    pivot = F.max(F.struct("typicality", "node"))["node"].alias("pivot")
    pivots = (
        postings.groupBy("value")
        .agg(pivot, F.count("*").alias("length"))
        .filter("length > 1")
    )
    members = postings.join(prepare_for_skew_join(pivots), "value")
    return members.select("pivot", "node", "n_shingles").distinct()


def _prune_candidates(
    members: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop members with too many unique shingles to match even their smallest neighbour.

    This exact check on full sets avoids pairwise comparison of documents that only share a long
    passage.
    """
    postings = _postings(
        _compute_sketches(contents.join(members, "node", "semi"), similarity, None)
    )
    unique_shingles = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length = 1")
    )
    unique_counts = (
        postings.join(prepare_for_skew_join(unique_shingles), "value")
        .groupBy("node")
        .count()
    )
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    min_percent = similarity.min_percent
    candidates = members.join(unique_counts, "node", "left").withColumn(
        "shareable", max_overlap
    )
    candidates = scratch.store(
        candidates.filter(f"100 * shareable >= {min_percent} * n_shingles")
    )
    min_sizes = prepare_for_skew_join(
        candidates.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    )
    can_meet_threshold = (
        f"{100 + min_percent} * shareable >= {min_percent} * (n_shingles + smallest)"
    )
    return candidates.join(min_sizes, "pivot").filter(can_meet_threshold)


def _unmatched_tiles(members: DataFrame, tile_seats: int) -> DataFrame:
    """Pair each partition of unmatched members with every partition in its neighbourhood.

    Unmatched members (``is_stray``) are those not connected to the pivot. Their partitions are
    numbered from -1 down, and those of the pivot's component from 0 up.
    """
    is_unmatched = F.col("is_stray")
    part_counts = members.groupBy("pivot").agg(
        _parts(F.when(is_unmatched, _size_units()).otherwise(0), tile_seats).alias(
            "stray_parts"
        ),
        _parts(F.when(~is_unmatched, _size_units()).otherwise(0), tile_seats).alias(
            "joined_parts"
        ),
    )
    node_hash = F.xxhash64("node")
    unmatched_parts = F.col("stray_parts")
    matched_parts = F.col("joined_parts")
    max_other_part = F.when(is_unmatched, matched_parts - 1).otherwise(-1)
    return (
        members.join(
            prepare_for_skew_join(part_counts.filter(unmatched_parts > 0)), "pivot"
        )
        .withColumn(
            "part",
            F.when(is_unmatched, -1 - F.pmod(node_hash, unmatched_parts)).otherwise(
                F.pmod(node_hash, matched_parts)
            ),
        )
        .withColumn(
            "other_part", F.explode(F.sequence(-unmatched_parts, max_other_part))
        )
        .withColumn(
            "root", F.when(is_unmatched, F.col("root")).otherwise(F.col("pivot"))
        )
    )


def _size_units() -> Column:
    return F.ceil(F.col("n_shingles") / SHINGLES_PER_SIZE_UNIT)


def _parts(size_units: Column, tile_seats: int) -> Column:
    return F.ceil(F.sum(size_units) / tile_seats)


def _link_tiles(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``part`` with its ``other_part`` and update every member's component ``root``."""
    part_cols = "part", "other_part"
    tiles = members.withColumns(
        {"low_part": F.least(*part_cols), "high_part": F.greatest(*part_cols)}
    )
    tiles = tiles.select(*TILE_KEY, "part", "node", "n_shingles", "root").join(
        contents, "node"
    )
    sorted_tiles = repartition_by_keys(tiles, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "node"
    )
    return sorted_tiles.mapInArrow(partial(_link_partition, similarity), LINKED_SCHEMA)


def _link_partition(similarity: SimilarityConfig, batches: Batches) -> Batches:
    results = (
        _link_tile(tile, similarity) for tile in iter_sorted_groups(batches, TILE_KEY)
    )
    while tables := list(islice(results, TILES_PER_BATCH)):
        yield from pa.concat_tables(tables).combine_chunks().to_batches()


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    pivot, low_part, high_part = (tile[name][0].as_py() for name in TILE_KEY)
    nodes, parts, roots = (tile[name].to_numpy() for name in ("node", "part", "root"))
    pair_mask = np.triu(np.not_equal.outer(parts, parts) | (low_part == high_part), 1)
    roots = link_documents(utf8_bytes(tile["text"]), roots, pair_mask, similarity)
    is_unmatched = ~np.isin(roots, roots[nodes == pivot])
    links = tile.select(["pivot", "node", "n_shingles"]).append_column("root", [roots])
    return links.append_column("is_stray", [is_unmatched])
