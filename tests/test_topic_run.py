"""End-to-end tests for the topic job: outputs, reruns, resuming and the CLI."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from topicloom import RunConfig, cli
from topicloom.jobs import topic_run
from topicloom.operators.corpus import number_duplicates
from topicloom.queries.inputs import EncyclopediaDataset
from topicloom.sources.csv_corpus import DUMP_SCHEMA, restore_dump_files
from topicloom.sources.exports import read_topics_csv
from topicloom.sources.files import Folder
from topicloom.sources.stop_words import count_entries, read_stop_list_files

SETTINGS = {
    "num_topics": 3,
    "max_iterations": 2,
    "subsampling_rate": 0.8,
    "terms_per_topic": 4,
}


@pytest.fixture
def quick(spark, odd_tables):
    return EncyclopediaDataset(spark, odd_tables, RunConfig(**SETTINGS))


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_cli_train_and_score(spark, odd, command, tmp_path):
    dump = odd.dump_files()
    output = tmp_path / "run"
    config_path = tmp_path / "config.json"
    for num_topics in (5, 3):
        config_path.write_text(json.dumps({**SETTINGS, "num_topics": num_topics}))
        command("train", dump, output, "--config", config_path)

    metrics = json.loads((output / "metrics.json").read_text("utf-8"))
    topics_json = json.loads((output / "topics.json").read_text("utf-8"))
    assert (
        topics_json["metadata"].pop("timestamp") and topics_json["metadata"] == metrics
    )
    assert (
        metrics["total_time"] > metrics["training_time"] > 0 > metrics["log_likelihood"]
    )
    assert [metrics["config"][name] for name in ("input_path", "output_dir")] == [
        dump,
        str(output),
    ]
    loaded_count, valid_length_count, corpus_count = metrics["row_counts"].values()
    assert odd.table("dump_records").filter("raw_record != ''").count() == loaded_count
    assert loaded_count > valid_length_count > corpus_count == metrics["num_docs"]

    topic_rows = [
        (topic["topic_id"], rank, entry["term"], entry["weight"])
        for topic in topics_json["topics"]
        for rank, entry in enumerate(topic["top_terms"], start=1)
    ]
    assert len(topic_rows) == 3 * 4
    assert_same_rows(read_topics_csv(spark, str(output / "topics_csv")), topic_rows)
    terms = json.loads((output / "vocabulary.json").read_text("utf-8"))
    vocabulary_df = spark.read.parquet(str(output / "stages" / "vocabulary"))
    assert_same_rows(enumerate(terms), vocabulary_df.select("term_id", "term"))
    charts = {
        path.name: spark.read.parquet(str(path))
        for path in (output / "charts").iterdir()
    }
    assert charts["dominance"].agg(F.sum("n_articles")).first()[0] == corpus_count
    assert [charts[name].count() for name in ("bars", "cloud", "heatmap")] == [
        12,
        12,
        20 * 3,
    ]

    command(
        "score", dump, tmp_path / "scored", "--model", output / "model", "--infer-types"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scored" / "assignments")).select(
            "probability"
        ),
        spark.read.parquet(str(output / "stages" / "assignments")).select(
            "probability"
        ),
    )


def test_stop_lists_load_by_language_code_or_name_and_raise_if_missing(
    spark, command, tmp_path
):
    files = {
        "indonesian": b"yang\r\ndi\r yang\n\nyang",
        "en.txt": b"the\n",
        "dutch": b"de\n",
        "fr": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    languages = ("id", "english", "fr")
    entries = count_entries(
        read_stop_list_files(spark, str(tmp_path), languages), languages
    )
    expected = [
        ("id", "yang", 2),
        ("id", "di", 1),
        ("id", " yang", 1),
        ("english", "the", 1),
    ]
    assert_same_rows(entries, expected)

    (tmp_path / "config.json").write_text(
        json.dumps({"stop_languages": ["id", "german"]})
    )
    with pytest.raises(FileNotFoundError, match="german"):
        command(
            "train",
            "in",
            "out",
            "--config",
            tmp_path / "config.json",
            "--stop-words",
            tmp_path,
        )


def test_csv_training_is_independent_of_file_layout(spark, quick, tmp_path):
    records = quick.table("dump_records")
    records = records.union(records.filter("record_id < 9")).union(
        records.filter("record_id < 4")
    )
    model_masses = []
    for num_files in (1, 7):
        source = Folder(spark, tmp_path / f"dump-{num_files}")
        restore_dump_files(
            records.repartition(num_files), source.path, DUMP_SCHEMA.names
        )
        run = topic_run.TopicRun.from_csv(
            source, quick.tokenizer, str(tmp_path / f"run-{num_files}")
        )
        model_masses.append(run.model.masses)
    np.testing.assert_allclose(*model_masses, rtol=1e-7)


def test_duplicates_are_numbered_consecutively(spark):
    documents = spark.range(3_000).withColumn(
        "content", F.least(F.col("id"), F.lit(10))
    )
    numbered = number_duplicates(documents, "id", "content").select("content", "copy")
    assert_same_rows(numbered, [(min(i, 10), max(i - 10, 0)) for i in range(3_000)])


def test_same_size_input_change_invalidates_saved_stage(spark, quick, tmp_path):
    def run_tokens_stage():
        source = Folder(spark, tmp_path / "in")
        output = str(tmp_path / "run")
        return topic_run.TopicRun.from_csv(
            source, quick.tokenizer, output, resume=True
        ).tokens

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("text\n" + "kota " * 30)
    assert [run_tokens_stage().reused, run_tokens_stage().reused] == [False, True]
    (tmp_path / "in" / "a.csv").write_text("text\n" + "desa " * 30)
    assert run_tokens_stage().rows.first().tokens == ["desa"] * 30


def test_cli_lists_and_runs_queries(spark, odd, command, tmp_path, capsys):
    command("list")
    assert "lda_topics: The 20 topics" in capsys.readouterr().out
    command("query", "min_token_filter", odd.folder, "--result", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == odd.corpus().count()


def test_resumed_run_reuses_stages_and_matches_uninterrupted_run(
    quick, tmp_path, monkeypatch
):
    top_terms = topic_run.top_terms

    def failing_top_terms(*args):
        weight = F.when(F.col("topic_id") == 2, F.raise_error("stop")).otherwise(
            F.col("weight")
        )
        return top_terms(*args).withColumn("weight", weight)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stop"):
        patched.setattr(topic_run, "top_terms", failing_top_terms)
        quick.article_run(str(tmp_path / "broken")).complete()

    resumed, baseline = (
        quick.article_run(str(tmp_path / name)) for name in ("broken", "whole")
    )
    report = resumed.stage_report().collect()
    assert [row.reused for row in report] == [True, True, True, False, False]
    for name in topic_run.STAGE_NAMES:
        assert_same_rows(
            resumed.run_through(name).rows, baseline.run_through(name).rows, 1e-7
        )

    finished = quick.article_run(str(tmp_path / "broken"))
    assert finished.assignments.reused
    assert finished.model.digest() == resumed.model.digest()


def test_config_change_invalidates_saved_stages(quick, tmp_path):
    reconfigured = replace(quick, config=replace(quick.config, min_tokens=30))
    assert not quick.article_run(str(tmp_path)).vocabulary.reused
    assert not reconfigured.article_run(str(tmp_path)).tokens.reused
    # The saved vocabulary is complete but stale: its upstream tokens stage has been overwritten.
    second_attempt = reconfigured.article_run(str(tmp_path))
    assert second_attempt.tokens.reused and not second_attempt.vocabulary.reused
