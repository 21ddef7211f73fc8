"""Tests for text cleaning, tokenization and corpus filtering."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from topicloom import RunConfig, Tokenizer
from topicloom.functions.text import clean, count_tags, strip_tags
from topicloom.operators.corpus import screen, select_corpus
from topicloom.sources.stop_words import (
    load_bundled_stop_lists,
    load_tokenizer,
    read_stop_list_files,
)

TOKENIZER = Tokenizer(frozenset({"the", "yang"}))

# The malformed markup and URLs are synthetic test data.
CASES = [
    (None, ""),
    ("", ""),
    ("Sepak BOLA", "sepak bola"),
    ("lihat HTTPS://x.example/a?b=1 kota", "lihat kota"),
    ("awwwards kota", "kota"),
    ("http www kota", "http www kota"),
    ("hwww whttp kota", "hwww whttp kota"),
    ("kota<br>desa", "kotadesa"),
    ("kota<>desa", "kota desa"),
    ('<a href="http://x.example">kota</a> desa', "href desa"),
    ('<a href="http://x.example">kota</a> desa <b>raja</b>', "raja"),
    ("satu < dua\ntiga > empat", "satu empat"),
    ("satu <i>dua</i> < tiga $1 \\ empat", "satu dua tiga empat"),
    ("laba-laba", "laba laba"),
    ("abc123def 2024 h2o", "abcdef"),
    ("ht1tpkota w2wwdesa 9www.x.example mat𝟘ika", "httpkota wwwdesa matika"),
    ("foo_bar ___", "foo_bar ___"),
    ("Café STRAßE niño", "café straße niño"),
    ("km² abc٣def", "km² abcdef"),
    ("cafés", "cafe"),
    ("www.x.example kota", "kota"),
    ("kota&amp;desa", "kota amp desa"),
    (f"ab abc {'x' * 20} {'y' * 21}", f"abc {'x' * 20}"),
    (f"𠀡𠁆 {'𠀡' * 20}", "𠀡" * 20),
    ("The kota yang kota", "kota kota"),
    ("İstanbul", "stanbul"),
    ("ΟΔΟΣ", "οδος"),
]
FRAGMENTS = st.sampled_from(
    ["http", "www", "<", ">", " ", "\n", " ", "the", "Kota", "7", "_"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=30).map("".join)


def test_tokenizer_handles_edge_cases(spark):
    df = spark.createDataFrame([(text,) for text, _ in CASES], "text string")
    assert_same_rows(
        df.select("text", F.array_join(TOKENIZER.tokens("text"), " ")), CASES
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=10, max_size=30))
def test_tokens_match_filtered_words_of_cleaned_text(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for cleaned, tokens in df.select(clean("text"), TOKENIZER.tokens("text")).collect():
        valid_length_words = [
            word for word in cleaned.split(" ") if 3 <= len(word) <= 20
        ]
        assert tokens == [
            word for word in valid_length_words if word not in TOKENIZER.stop_words
        ]


def test_unclosed_tags_are_processed_in_linear_time(spark):
    df = spark.createDataFrame([("<b>" + "<" * 1_000_000,)], "text string")
    start_time = time.monotonic()
    stripped_length, tag_count = df.select(
        F.length(strip_tags("text")), count_tags("text")
    ).first()
    assert (stripped_length, tag_count) == (1_000_000, 1)
    assert time.monotonic() - start_time < 60


def test_empty_stop_list_keeps_all_tokens(spark):
    (tokens,) = spark.range(1).select(Tokenizer().tokens(F.lit("The kota"))).first()
    assert tokens == ["the", "kota"]


def test_filter_bounds_are_inclusive(spark):
    expected = [
        (None, "missing"),
        ("bola " * 19 + "bola", "too_short"),
        ("bola " * 20, "kept"),
        ("bola " * 10_000, "kept"),
        ("bola " * 10_000 + "x", "too_long"),
        ("spesies " * 14, "few_tokens"),
        ("spesies " * 15, "kept"),
    ]
    documents = spark.createDataFrame(expected, "text string, wanted string")
    assert screen(documents, TOKENIZER).filter("outcome != wanted").isEmpty()
    assert_same_rows(
        select_corpus(documents, TOKENIZER).select("wanted"), [("kept",)] * 3
    )


def test_rejects_non_string_text_column(spark):
    with pytest.raises(ValueError, match="string column 'text'"):
        select_corpus(spark.range(3).toDF("text"), TOKENIZER)


def test_loads_custom_and_bundled_stop_lists(spark, tmp_path):
    (tmp_path / "id.txt").write_text("yang\n\ndan\n")
    (tmp_path / "en.txt").write_text("the\n")
    (tmp_path / "nl.txt").write_text("het\n")
    stop_lists = read_stop_list_files(spark, str(tmp_path), RunConfig().stop_languages)
    custom_tokenizer = load_tokenizer(stop_lists, RunConfig())
    assert custom_tokenizer.stop_words == {"yang", "dan", "the"}
    bundled_tokenizer = load_tokenizer(
        load_bundled_stop_lists(spark, ("id", "en")), RunConfig()
    )
    assert {"yang", "the"} < bundled_tokenizer.stop_words
    with pytest.raises(ValueError, match="jv"):
        load_bundled_stop_lists(spark, ["jv"])
