"""Tests for exact deduplication, the snapshot index and fuse filters."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, id_order, random_text, read_table_rows
from topicloom.llm import exact_dedup, queries
from topicloom.llm.exact_dedup import SnapshotIndex, deduplicate
from topicloom.llm.fuse_filter import FuseFilter
from topicloom.llm.rows import filter_kept_documents
from topicloom.sources.files import Folder


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min(ids, key=id_order)
        yield from (
            (i, keep_id, len(ids), i == keep_id, sha256(text.encode()).hexdigest())
            for i in ids
        )


def add_batch_and_get_keep_ids(index, spark, name, rows):
    return dict(
        index.add(name, documents(spark, rows)).select("doc_id", "keep_id").collect()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=count + 50_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.build(np.tile(keys[:count], 2))
    assert fuse_filter.may_contain(keys[:count]).all()
    assert fuse_filter.may_contain(keys[count:]).mean() < 1.5 / 256
    assert len(fuse_filter.table) < 1.2 * count + 200


def test_deduplicates_edge_cases_and_hot_key_across_batches(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 100_000)
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x1cb",
        None,
        "",
        " ",
    ]
    texts += [
        "\n\n",
        long_text,
        long_text + "!",
        *["hot"] * 40,
        *(random_text(rng, 1) for _ in range(40)),
        long_text,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -9),
        (None, "hot"),
        (None, "own"),
        *[(200, "twice")] * 2,
        (200, "other"),
    ]
    docs = documents(spark, rows)
    decisions = deduplicate(docs, batches=3)
    assert_same_rows(decisions.drop("text_hash"), brute_force(rows))

    deduplicated = filter_kept_documents(docs, decisions)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [row[:1] for row in set(brute_force(rows)) if row[3]],
    )


def test_earliest_batch_takes_precedence_after_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    first_batch = [(10, "a"), (11, "b")]
    second_batch = [(1, "a"), (3, "c"), (2, "c")]
    index = SnapshotIndex(spark, str(tmp_path), buckets=3)
    assert add_batch_and_get_keep_ids(index, spark, "first", first_batch) == {
        10: 10,
        11: 11,
    }
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(Folder, "write_json", None)
        add_batch_and_get_keep_ids(index, spark, "second", second_batch)

    reopened = SnapshotIndex(spark, str(tmp_path))
    assert add_batch_and_get_keep_ids(reopened, spark, "second", second_batch) == {
        1: 10,
        2: 2,
        3: 2,
    }
    assert add_batch_and_get_keep_ids(reopened, spark, "first", first_batch) == {
        10: 10,
        11: 11,
    }
    assert reopened.names() == ["first", "second"]

    texts = spark.createDataFrame(
        [(str(text),) for text in ["a", *range(2_000)]], "text string"
    )
    positives = to_sorted_rows(
        reopened.screen(texts.select(F.unhex(F.sha2("text", 256)).alias("digest")))
    )
    assert {(sha256(b"a").digest(), 0), (sha256(b"a").digest(), 1)} <= set(positives)
    assert len(positives) < 50


def test_detects_hash_collisions_without_shuffling_stored_text(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    original_sha2 = F.sha2
    original_known = SnapshotIndex._known
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def known_with_explain(*args):
        df = original_known(*args)
        df.explain("formatted")
        return df

    # Hash only the first character to force collisions between different texts.
    monkeypatch.setattr(
        exact_dedup.F, "sha2", lambda text, n: original_sha2(F.substring(text, 1, 1), n)
    )
    monkeypatch.setattr(SnapshotIndex, "_known", known_with_explain)
    index = SnapshotIndex(session, str(tmp_path))
    add_batch_and_get_keep_ids(index, session, "first", [(1, "apple"), (2, "bean")])
    assert add_batch_and_get_keep_ids(
        index, session, "second", [(3, "avocado"), (4, "bean")]
    ) == {3: 3, 4: 2}
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search("text#|arrived#", "".join(shuffle_inputs))
    with pytest.raises(Exception, match="same SHA-256"):
        add_batch_and_get_keep_ids(index, session, "third", [(5, "corn"), (6, "cress")])


def test_empty_input(spark):
    assert deduplicate(documents(spark, [])).isEmpty()


def test_sample_table_matches_brute_force(spark, sample_tables):
    expected = brute_force(
        read_table_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.exact_copies(spark, sample_tables), expected)
