"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_text, read_table_rows
from topicloom.llm import byte_bpe, queries

WHITE_SPACE = "\t\n\v\f\r \x1c\x85\xa0 ᠎ ​  　﻿"


@pytest.fixture(scope="module")
def codec(spark):
    return byte_bpe.Codec.load(spark)


@pytest.fixture(scope="module")
def expected_ids():
    path = Path(os.environ[byte_bpe.TOKENIZER_DIR_ENV_VAR], byte_bpe.DEFAULT_RANKS_FILE)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(WHITE_SPACE + "   'stlaé²1.€語🌋\0") | st.text(), min_size=1, max_size=4
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    for text, starts, ends in zip(
        texts, *(offsets.to_pylist() for offsets in codec.offsets(ids))
    ):
        assert list(zip(starts, ends)) == codec.tokenizer.encode(text).offsets


def test_edge_case_rows_round_trip(spark, codec, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TEXT_BYTES", 1_000)
    long_text = random_text(random.Random(12), 50_000, "dd")
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        *[(3, "it's 🌋  ")] * 2,
        (4, long_text),
    ]
    rows += [(5, "ab" * 5_000), (6, " " * 3_000 + "x")]
    encoded = byte_bpe.encode(documents(spark, rows), codec)
    expected = [(i, len(ids := expected_ids(text or "")), ids) for i, text in rows]
    assert_same_rows(encoded.select("doc_id", "n_tokens", "token_ids"), expected)
    decoded = byte_bpe.decode(encoded, codec).select("doc_id", "text")
    assert_same_rows(decoded, [(i, text or "") for i, text in rows])


def test_decode_handles_truncated_characters_and_invalid_ids(
    spark, codec, expected_ids
):
    emoji_ids = expected_ids("🌋")
    id_lists = [emoji_ids, emoji_ids[:-1], [], None, [5, None], [-1], [10**6]]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    texts = [
        row.text for row in byte_bpe.decode(encoded, codec).orderBy("doc_id").collect()
    ]
    assert len(emoji_ids) > 1 and texts == ["🌋", "�", "", None, None, None, None]


def test_empty_input(spark, codec):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), codec), codec
    ).isEmpty()


def test_sample_table_matches_tiktoken(spark, sample_tables, expected_ids):
    expected = []
    for doc_id, text in read_table_rows(sample_tables, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            sha256(data) for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_same_rows(queries.token_digests(spark, sample_tables), expected)
