"""Tests for substring deduplication against brute-force counts of minimum-length substrings."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_text, read_table_rows, to_arrow
from topicloom.llm import prefix_free, queries, substring_dedup


def brute_force(rows, min_length):
    """Yield the document ID, byte length, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    starts = [range(len(text) - min_length + 1) for text in texts]
    counts = Counter(
        hash(text[i : i + min_length])
        for text, doc_starts in zip(texts, starts)
        for i in doc_starts
    )
    for (doc_id, _), text, doc_starts in zip(rows, texts, starts):
        mask = bytearray(len(text))
        for i in doc_starts:
            if counts[hash(text[i : i + min_length])] > 1:
                mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def repeated_passages(rows, min_words):
    """Yield the maximal word spans covered by repeated passages for each row."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams = [
        [text[i : i + min_words] for i in range(len(text) - min_words + 1)]
        for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for text, doc_ngrams in zip(texts, ngrams):
        mask = bytearray(len(text))
        for i, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                mask[i : i + min_words] = b"x" * min_words
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_matches_brute_force(spark, rows, min_length):
    result = substring_dedup.remove_duplicate_substrings(
        documents(spark, rows), min_length
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, min_length), key=repr)


def test_min_length_boundaries_and_edge_cases(spark):
    rng = random.Random(1)
    shared_text = random_text(rng, 200)
    split_text = random_text(rng, 100)[:400]
    rows = [
        (1, "<" + shared_text[:400] + ">"),
        (2, "(" + shared_text[:400] + ")"),
        (3, "<" + shared_text[500:899] + ">"),
        (4, "(" + shared_text[500:899] + ")"),
        (5, split_text[:200]),
        (6, split_text[200:]),
        (7, split_text),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "xyz" * 1_000 + "!"),
        (11, "é" + "\0" * 200 + "🌋" * 50 + "ä"),
        (12, "ĩ" + "\0" * 200 + "🌋" * 50 + "ö"),
        (13, None),
        (14, ""),
        (None, random_text(rng, 90) + shared_text[:450]),
        (1, random_text(rng, 100)),
        *[(15, random_text(rng, 100))] * 2,
        (
            -(2**40),
            random_text(rng, 60_000) + shared_text[30:430] + random_text(rng, 50),
        ),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [24, 50])
def test_frequent_passages_across_many_blocks(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 20 * length)
    rng = random.Random(length)

    def make_noise(size):
        return "".join(rng.choices("ab", k=size))

    short_passage = make_noise(length - 8)
    long_passage = make_noise(3 * length)
    texts = [
        make_noise(rng.randrange(40)) + short_passage + make_noise(20)
        for _ in range(120)
    ]
    texts += [
        long_passage[: rng.randrange(len(long_passage))] + make_noise(30)
        for _ in range(60)
    ]
    texts += [make_noise(rng.randrange(1, 9)) * 12 for _ in range(20)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 400)


def test_sample_table_matches_brute_force(spark, tiny_tables):
    rows = read_table_rows(tiny_tables, "documents", "doc_id", "text")
    passage_word_counts = [
        sum(end - start for start, end in word_spans)
        for word_spans in repeated_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
            word_count,
        )
        for (doc_id, size, spans, remaining), word_count in zip(
            brute_force(rows, 400), passage_word_counts
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, tiny_tables), expected)


def test_counts_passages_below_removal_threshold(spark, tmp_path):
    long_passage = [f"a{i}" for i in range(51)]
    short_passage = [f"b{i}" for i in range(50)]
    cases = [
        (1, " ".join(["before", *long_passage, "after"]), 51),
        (2, "\r\n".join(long_passage), 51),
        (3, " ".join(["one", *short_passage, "two"]), 0),
        (4, " ".join(["three", *short_passage, "four"]), 0),
    ]
    pq.write_table(to_arrow(case[:2] for case in cases), tmp_path / "documents.parquet")
    expected = [
        (doc_id, len(text), 0, 0, sha256(text.encode()).hexdigest(), word_count)
        for doc_id, text, word_count in cases
    ]
    assert_same_rows(queries.repeated_substrings(spark, str(tmp_path)), expected)


def test_passage_detection_matches_whole_words_without_affecting_removal(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 1_000)
    rng = random.Random(2)
    frequent_passage = random_text(rng, 6)
    short_passage = random_text(rng, 5, "dd")
    rows = [
        (
            i,
            f"a{i} {frequent_passage} b{i}\t{frequent_passage} c{i} {short_passage} d{i}",
        )
        for i in range(300)
    ]
    rows += [
        (None, frequent_passage),
        (1, "x " * 7),
        (2, "y " * 6),
        (3, None),
        (4, " \n"),
    ]
    rows += [(5, random_text(rng, 40))] * 2
    result = substring_dedup.remove_duplicate_substrings(
        documents(spark, rows), 50, passage_words=6
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            [*map(tuple, r.spans)],
            bytes(r.kept),
            [*map(tuple, r.passages)],
        )
        for r in result
    ]
    passages = repeated_passages(rows, 6)
    expected = [
        (*dedup_row, word_spans)
        for dedup_row, word_spans in zip(brute_force(rows, 50), passages)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_unique_word_separates_repeated_passages(spark):
    # Synthetic partial collisions: the other two words each share half of the first word's hash.
    separator = "w1636649"
    prefix_collision = "w4483053"
    suffix_collision = "w3266171"
    left, right = "a b c d e f", "u v w x y z"
    texts = [
        f"{left} {separator} {right}",
        f"{left} {prefix_collision}",
        f"{suffix_collision} {right}",
    ]
    result_df = substring_dedup.remove_duplicate_substrings(
        documents(spark, [*enumerate(texts)]), passage_words=6
    )
    actual = {row.doc_id: [*map(tuple, row.passages)] for row in result_df.collect()}
    assert actual == {0: [(0, 6), (7, 13)], 1: [(0, 6)], 2: [(1, 7)]}


@settings(deadline=None)
@given(st.text("ab\0", min_size=30, max_size=200), st.integers(24, 30))
def test_phrases_have_bounded_length_and_cover_all_start_offsets(text, length):
    starts, triggers = prefix_free.parse(text.encode(), length)
    assert starts[0] == 0 and triggers[-1] >= len(text) - length
    assert np.array_equal(starts[1:], triggers[:-1] + 1)
    assert (triggers - starts).max() < prefix_free.trigger_gap(length)


@settings(deadline=None)
@given(st.lists(st.text("a\0b", max_size=12).map(str.encode), min_size=1, unique=True))
def test_suffix_ranks_match_lexicographic_order(phrases):
    suffixes = [phrase[i:] for phrase in phrases for i in range(len(phrase) + 1)]
    sorted_suffixes = sorted(set(suffixes))
    assert prefix_free.suffix_ranks(phrases).tolist() == [
        sorted_suffixes.index(s) for s in suffixes
    ]
