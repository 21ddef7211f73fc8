"""Tests for near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
import re
import string
from itertools import combinations, pairwise

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, id_order, random_text, read_table_rows
from topicloom.llm import near_dedup, queries
from topicloom.llm.bottom_k import SimilarityConfig
from topicloom.llm.components import connected_components
from topicloom.plans.storage import ScratchSpace

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap >= 75 * len(shingle_sets[a] | shingle_sets[b])
            and b not in clusters[a]
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), doc_shingles, cluster in zip(rows, shingle_sets, clusters):
        canonical_id = min((rows[member][0] for member in cluster), key=id_order)
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


def assert_matches_brute_force(spark, rows, **options):
    result_df = near_dedup.find_near_duplicates(documents(spark, rows), **options)
    assert_same_rows(result_df.drop("text_hash"), brute_force(rows))


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def test_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    rng = random.Random(8)
    long_text = random_text(rng, 80_000)
    texts = [
        numbered_words(0, 8),
        numbered_words(0, 7),
        numbered_words(20, 27),
        numbered_words(20, 26),
    ]
    texts += [numbered_words(1_000, 1_404), numbered_words(1_000, 1_304)]
    texts += [numbered_words(2_000, 2_404), numbered_words(2_000, 2_303)]
    texts += [numbered_words(start, start + 74) for start in range(3_000, 3_200, 10)]
    texts += [
        "One  two",
        "ONE\ttwo\n",
        "one two three",
        "École",
        "école",
        "a\xa0b",
        "a b",
    ]
    texts += [
        None,
        "",
        " \n",
        long_text,
        apply_random_edits(rng, long_text, 900),
        apply_random_edits(rng, long_text, 4_000),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (None, "one two"),
        *[(90, "twice")] * 2,
        (90, "another text"),
    ]
    assert_matches_brute_force(spark, rows)


def test_finds_all_matches_when_hot_keys_span_tiles(spark):
    rng = random.Random(9)
    original = random_text(rng, 220)
    passage = random_text(rng, 90)
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randrange(4)) for _ in range(40)
    ]
    for _ in range(25):
        variant = apply_random_edits(rng, original, rng.randint(5, 10))
        texts += [variant, apply_random_edits(rng, variant, rng.randint(4, 8))]
    texts += [f"{passage} {random_text(rng, rng.randint(8, 30))}" for _ in range(50)]
    # Substrings of one text have no unique shingles, so they only match through hot keys.
    texts += [numbered_words(5_000, 5_160)]
    texts += [
        numbered_words(5_000 + offset, 5_060 + offset) for offset in range(0, 100, 7)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), tile_seats=3)


def test_shared_passage_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(10)
    member_counts = []
    link_tiles = near_dedup._link_tiles

    def link_tiles_spy(members_df, *args):
        member_counts.append(members_df.count())
        return link_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    passage = random_text(rng, 100)
    rows = [
        (i, f"{passage} {numbered_words(100 * i, 100 * i + 25)}") for i in range(300)
    ]
    assert_matches_brute_force(spark, rows, tile_seats=10)
    assert (
        len(member_counts) == 2
        and member_counts[0] < 2 * len(rows)
        and member_counts[1] == 0
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(11).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 560)),
        (777, 777),
        (500, 999),
    ]
    with ScratchSpace(spark) as scratch:
        roots = dict(
            connected_components(spark.createDataFrame(edges), scratch).collect()
        )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 560), 999], 500
    )


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_sample_table_matches_brute_force(spark, tiny_tables):
    expected = brute_force(read_table_rows(tiny_tables, "documents", "doc_id", "text"))
    assert_same_rows(queries.near_copies(spark, tiny_tables), expected)
