"""Tests for the five corpus pipeline stages, run in sequence and in isolation."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, random_text, to_arrow
from topicloom.plans.storage import store


def clean_rows(count):
    rng, rows = random.Random(18), []
    for doc_id in range(count):
        lang = rng.choice(["aa", "bb"])
        source = ["hot", "hot", "hot", "b", None][doc_id % 5]
        rows.append(
            (doc_id, random_text(rng, 600, lang), lang if doc_id % 9 else None, source)
        )
    return rows


def test_chained_stages_produce_expected_rows(spark):
    clean = clean_rows(150)
    invalid = [(200, None, "aa"), (201, "", "aa"), (202, "12 345", "bb")]
    exact_duplicates = [
        (210, clean[0][1].replace(" ", "\n")),
        (None, clean[1][1]),
        clean[2],
    ]
    near_duplicates = [(220, clean[3][1] + " one more"), (221, clean[4][1][40:])]
    docs_df = documents(spark, [*clean, *invalid, *exact_duplicates, *near_duplicates])
    schema, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = store(stage(spark, docs_df, "unused"))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in [*clean, *exact_duplicates, *near_duplicates]
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in [*clean, *near_duplicates]
    )
    assert ids_by_stage["near_dedup"] == Counter(range(150))
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["byte_bpe"]
        <= ids_by_stage["near_dedup"]
    )
    source_counts = Counter(clean[doc_id][3] for doc_id in ids_by_stage["byte_bpe"])
    assert (
        55 < source_counts["hot"] < 80
        and min(source_counts["b"], source_counts[None]) >= 27
    )
    for row in docs_df.collect():
        assert row.decoded_sha256 == sha256(clean[row.doc_id][1].encode()).hexdigest()
        assert row.n_tokens == len(row.token_ids) > 600


@pytest.mark.parametrize(
    "name, count",
    {
        "language_id": 4,
        "exact_dedup": 4,
        "near_dedup": 5,
        "source_mixing": 6,
        "byte_bpe": 6,
    }.items(),
)
def test_stage_handles_edge_cases_in_isolation(spark, name, count):
    rows = [
        (None,),
        (1, ""),
        *[(2, "twice")] * 2,
        (2, "other"),
        (3, "long words " * 50_000),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert len(stage(spark, documents(spark, rows), "unused").collect()) == count


@pytest.mark.parametrize("rows", [[], [(7, "Hello world", "en", "web")]])
def test_runs_end_to_end_from_parquet(spark, tmp_path, rows):
    pq.write_table(to_arrow(rows), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")
    assert dict(result_df.collect()) == {row[0]: [15496, 995] for row in rows}
