"""Tests for model persistence, model versioning, keyed tables and file exports."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from topicloom.jobs.scoring import compare_with_saved, write_partitioned_by_topic
from topicloom.sources.exports import export_topics_csv, export_vocabulary
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.model_store import ModelHistory, load_model, save_model

SCHEMA = "id int, value string"


def test_save_model_overwrites_existing_model_and_preserves_scores(
    spark, odd, tmp_path
):
    save_model(
        spark, replace(odd.current, model=odd.models.load("coarse")), str(tmp_path)
    )
    save_model(spark, odd.current, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.tokenizer == odd.tokenizer
    rows = compare_with_saved(odd.scored(), odd.texts(), loaded, "article_id").collect()
    assert len(rows) == odd.corpus().count()
    assert all(row.same_mixture and row.topic_before == row.topic_after for row in rows)


def test_load_model_rejects_missing_or_partially_overwritten_model(
    spark, odd, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    model = save_model(spark, odd.current, str(tmp_path)).model
    modified_model = replace(model, masses=model.masses + 1)
    modified_model.to_frame(spark).write.parquet(
        str(tmp_path / "terms"), mode="overwrite"
    )
    with pytest.raises(OSError, match="checksum"):
        load_model(spark, str(tmp_path))


def test_model_history_skips_partially_written_version(spark, odd, tmp_path):
    history = ModelHistory(spark, str(tmp_path))
    assert history.latest() is None
    history.publish(replace(odd.current, notes={"name": "first"}))
    # Write a truncated manifest to simulate a crash during a save.
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "model.json").write_text('{"digest": "ab')
    assert history.latest().notes == {"name": "first"}
    history.publish(replace(odd.current, notes={"name": "second"}))
    assert (history.latest_version(), history.latest().notes) == (2, {"name": "second"})


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_every=2)
    assert table.version() is None and table.read().isEmpty()
    table.write_snapshot(
        0, spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    )
    changes = [
        [(1, "gone"), (2, None)],
        [(4, "d"), (3, "gone")],
        [(1, "back"), (4, "gone")],
    ]
    for version, rows in enumerate(changes, start=1):
        assert table.commit(
            version, spark.createDataFrame(rows, SCHEMA), F.col("value") == "gone"
        )
    assert not table.commit(2, spark.createDataFrame([(9, "replayed")], SCHEMA))

    assert (tmp_path / "snapshots" / "version=2" / "_SUCCESS").exists()
    assert to_sorted_rows(table.read(1)) == [(2, None), (3, "c")]
    assert to_sorted_rows(table.read()) == [(1, "back"), (2, None)]
    assert to_sorted_rows(table.upserts(1, 3)) == [(1, "back")]


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    df = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    failing_expr = F.when(F.col("id") == 2, F.raise_error("stop")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="stop"):
        table.commit(0, df.withColumn("value", failing_expr))
    assert table.version() is None
    table.commit(0, df)
    assert_same_rows(table.read(), df)


def test_writing_assignments_removes_stale_topic_partitions(spark, tmp_path):
    schema = "id int, dominant_topic int"
    path = tmp_path / "assignments"
    write_partitioned_by_topic(
        spark.createDataFrame([(1, 0), (2, 5)], schema), str(path)
    )
    assert to_sorted_rows(
        write_partitioned_by_topic(spark.createDataFrame([(1, 3)], schema), str(path))
    ) == [(1, 3)]
    assert [folder.name for folder in path.glob("dominant*")] == ["dominant_topic=3"]


def test_exports_are_single_ordered_utf8_files(spark, odd, tmp_path):
    terms = spark.createDataFrame(
        [(2, "𠀡𠁆𠀡"), (0, "café"), (1, "kota")], ["term_id", "term"]
    )
    export_vocabulary(terms, str(tmp_path / "vocabulary"))
    (part_file,) = (tmp_path / "vocabulary").glob("part*")
    lines = part_file.read_text("utf-8").splitlines()
    assert [json.loads(line)["term_id"] for line in lines] == [0, 1, 2]
    assert "café" in lines[0] and "𠀡𠁆𠀡" in lines[2]

    export_topics_csv(odd.current_top_terms(), str(tmp_path / "topics"))
    (part_file,) = (tmp_path / "topics").glob("part*")
    header, *lines = part_file.read_text("utf-8").splitlines()
    assert header == "topic_id,rank,term,weight"
    sort_keys = [tuple(map(int, line.split(",")[:2])) for line in lines]
    assert sort_keys == [(topic, rank) for topic in range(20) for rank in range(1, 16)]
