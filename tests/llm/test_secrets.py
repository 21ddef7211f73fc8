"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_text, read_table_rows
from topicloom.llm import queries
from topicloom.llm.secrets import redact, scan_secrets

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def base_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def fake_secret(seed, length=32):
    return "".join(random.Random(seed).choices("GHJKmnpqrstu23456789", k=length))


def test_base_spans_match_reference_on_dense_and_edge_case_texts(spark):
    rng = random.Random(13)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "🌋",
    ]
    fragments += ["token=", "AKIA", "Q7Q7Q7", "abc", "0f" * 8, "é", "-", "secret: "]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "f" * 31,
        "f" * 32,
        "AKIA" + "Z" * 11,
        "AKIA" + "Z" * 12,
        "token=token=abcd",
    ]
    texts += [
        "token=token: 12345678",
        random_text(rng, 100_000) + " token=" + "a1" * 100_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "token=12345678"),
        *[(-1, "e" * 40)] * 2,
        (-1, " " + "e" * 40),
    ]
    actual = [
        (
            row.doc_id,
            repr([(f.kind, f.start, f.end) for f in row.findings if f.is_base]),
        )
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, repr(base_spans(text))) for doc_id, text in rows]
    )
    assert {span[0] for text in texts[:300] for span in base_spans(text)} == {
        rule[0] for rule in BASE_RULES
    }


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = fake_secret(1)
    live_secret = fake_secret(2)
    example_token = "ghp_" + fake_secret(3)
    rows = [
        (i, f"{i}: token={example_secret} or {example_token}", None, f"owner{i % 3}")
        for i in range(6)
    ]
    rows += [
        (10 + i, f"{i}: token={live_secret} or ghp_{fake_secret(4)}", None, None)
        for i in range(6)
    ]
    rows += [
        (20, f"db://me:{fake_secret(5, 16)}@host, {fake_secret(6)}"),
        (21, "password: lovelyday"),
    ]
    rows += [
        (22, "secret = YOUR_KEY_4_HERE"),
        (23, random_text(random.Random(1), 500) + " 1" * 40),
    ]
    docs_df = documents(spark, rows)
    scan_df = scan_secrets(docs_df)
    findings = {
        row.doc_id: [
            (f.kind, f.verdict, f.owners, f.repositories) for f in row.findings
        ]
        for row in scan_df.collect()
    }
    assert findings[0] == [("assign", "example", 3, 6)]
    assert findings[10] == [("assign", "live", 1, 6), ("prefixed", "live", 1, 6)]
    assert findings[20] == [("url_password", "live", 1, 1), ("opaque", "live", 1, 1)]
    assert [findings[21][0][1], findings[22][0][1], findings[23]] == [
        "weak",
        "example",
        [],
    ]

    redacted = dict(redact(docs_df, scan_df, "#").collect())
    assert [redacted[i] for i in (10, 20, 21)] == [
        "0: token=# or #",
        "db://me:#@host, #",
        "password: #",
    ]
    assert all(redacted[doc_id] == text for doc_id, text, *_ in [rows[0], *rows[-2:]])


def test_counts_distinct_repositories_and_merges_overlapping_redactions(spark):
    text = "token=x" + "0a1b2c3d" * 4
    docs_df = documents(
        spark, [(i, f"{text} {i}", "one", f"owner{i % 3}") for i in range(9)]
    )
    scan_df = scan_secrets(docs_df, repository_column="lang")
    assert [(f.verdict, f.repositories) for f in scan_df.first().findings] == [
        ("live", 3)
    ] * 2
    assert dict(redact(docs_df, scan_df, "#").collect())[4] == "token=# 4"


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [
        (1, "🌋 Token = 'AKIA" + "Z" * 12 + "'"),
        (2, "0" * 31 + "api_key:" + "f" * 32),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:27,access:11:27", "hex:0:32,assign:31:71,hex:39:71"]
    assert [row.spans for row in actual] == expected
    assert [row.base_sha256 for row in actual] == [
        sha256(s.encode()).hexdigest() for s in expected
    ]


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_sample_table_matches_reference_without_python_udfs(
    spark, sample_tables, python_free
):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_tables).collect()
    }
    for doc_id, text in read_table_rows(sample_tables, "documents", "doc_id", "text"):
        row, spans = rows_by_id.pop(doc_id), base_spans(text, whole_matches=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in BASE_RULES
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(formatted_spans)
    assert not rows_by_id
