"""Tests that streaming results match batch results across micro-batches, restarts and crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.odd_tables import make_edge_case_rows, to_arrow
from topicloom import RunConfig, Tokenizer
from topicloom.operators.edits import distinct_edits, filter_valid_edits
from topicloom.operators.inference import evaluate
from topicloom.operators.training import initialize_model
from topicloom.sources.csv_corpus import DUMP_SCHEMA, stream_csv_corpus
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.model_store import ModelBundle, ModelHistory
from topicloom.sources.tables import stream_table
from topicloom.streaming import feed
from topicloom.streaming.sinks import STATE_SETTINGS, AppendSink, UpsertSink
from topicloom.streaming.training import TrainingSink

NUM_PARTS = 3


class LandingZone:
    """Source folder that receives edge-case edits out of order, with duplicates across files."""

    def __init__(self, spark, folder):
        self._files = folder / "article_edits.parquet"
        self._files.mkdir(parents=True)
        self.stream = stream_table(spark, str(folder), "article_edits")

    def deliver(self, part_index):
        rows = make_edge_case_rows()["article_edits"][part_index::NUM_PARTS]
        pq.write_table(
            to_arrow("article_edits", rows), self._files / f"{part_index}.parquet"
        )


def run_with_injected_failure(sink, landing_zone, monkeypatch, target_cls, method_name):
    """Process all parts, failing the second after ``method_name`` writes it to force a replay."""
    original_write = getattr(target_cls, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("crash made up for the test")

    landing_zone.deliver(0)
    sink.catch_up()
    landing_zone.deliver(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patched.setattr(target_cls, method_name, write_then_fail)
        sink.catch_up()
    landing_zone.deliver(2)
    sink.catch_up()


@pytest.mark.parametrize(
    "name",
    [
        "stream_edit_funnel",
        "stream_new_terms",
        "stream_topic_windows",
        "stream_latest_topic",
    ],
)
def test_upsert_sink_recovers_from_crash(spark, odd, tmp_path, monkeypatch, name):
    landing_zone = LandingZone(spark, tmp_path)
    vocabulary = odd.models.only("current").vocabularies
    transform, args, key_columns = {
        "stream_edit_funnel": (feed.daily_funnel, [odd.tokenizer], ["day"]),
        "stream_new_terms": (
            feed.unknown_term_counts,
            [odd.tokenizer, vocabulary],
            ["term"],
        ),
        "stream_topic_windows": (
            feed.topic_windows,
            [odd.current],
            ["window_start", "topic_id"],
        ),
        "stream_latest_topic": (feed.latest_page_topics, [odd.current], ["article_id"]),
    }[name]
    sink = UpsertSink(
        transform(landing_zone.stream, *args), str(tmp_path / "sink"), key_columns
    )
    run_with_injected_failure(sink, landing_zone, monkeypatch, KeyedTable, "commit")
    actual = (
        sink.read().filter("df >= 5") if name == "stream_new_terms" else sink.read()
    )
    assert_same_rows(actual, run_duckdb_query(name, odd.folder))


def test_streaming_scores_are_deduplicated_using_rocksdb_state(spark, odd, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    sink = AppendSink(
        feed.score_edits(landing_zone.stream, odd.current), str(tmp_path / "sink")
    )
    for part_index in range(NUM_PARTS):
        landing_zone.deliver(part_index)
        query = sink.start()
        query.awaitTermination()
    sink.catch_up()
    expected = run_duckdb_query("stream_topic_scoring", odd.folder)
    assert_same_rows(sink.read().select(*expected.column_names), expected)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_dump_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    records = stream_csv_corpus(spark, str(tmp_path / "in"), DUMP_SCHEMA).select(
        "id", "text"
    )
    sink = AppendSink(records, str(tmp_path / "sink"))
    header = ",".join(DUMP_SCHEMA.names)
    for filename in ("b.csv", "a.csv"):
        (tmp_path / "in" / filename).write_text(f'{header}\n1,2,,u,t,"x\ny"\nstray\n')
        sink.catch_up()
    sink.catch_up()
    assert_same_rows(sink.read(), [(1, "x\ny"), (None, None)] * 2)


def test_online_training_processes_edits_exactly_once_after_crash(
    spark, odd, tmp_path, monkeypatch
):
    config = RunConfig(num_topics=3, learning_offset=1.0)
    model = initialize_model(odd.current.model.vocabulary, config)
    initial_bundle = ModelBundle(model, Tokenizer(odd.tokenizer.stop_words, config))
    landing_zone = LandingZone(spark, tmp_path)
    sink = TrainingSink(
        landing_zone.stream, str(tmp_path / "sink"), initial_bundle, steps_per_batch=2
    )
    run_with_injected_failure(sink, landing_zone, monkeypatch, ModelHistory, "publish")

    edits = filter_valid_edits(
        distinct_edits(odd.table("article_edits")), odd.tokenizer
    )
    assert sink.history.latest_version() == NUM_PARTS
    progress = {"batch_id": 2, "steps": 2 * NUM_PARTS, "edits": edits.count()}
    assert sink.current().notes == progress | {"steps_per_batch": 2}
    before, after = evaluate(
        edits, {0: model, 1: sink.current().model}, "age"
    ).collect()
    assert after.log_perplexity < before.log_perplexity
