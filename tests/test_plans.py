"""Tests for physical plan properties that affect performance at scale."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows, run_duckdb_query
from topicloom.jobs.pages import PageStore
from topicloom.operators.corpus import select_corpus
from topicloom.operators.features import compute_term_weights
from topicloom.operators.inference import score
from topicloom.operators.model_blocks import with_model_blocks
from topicloom.operators.topic_usage import select_exemplars
from topicloom.operators.vocabulary import choose_vocabulary, compute_term_statistics
from topicloom.plans import bounds
from topicloom.plans.layout import (
    partitions_per_slice,
    ensure_scan_parallelism,
    top_n_per_group,
)
from topicloom.plans.storage import get_checkpoint_folder, temporary_table
from topicloom.queries import terms
from topicloom.sources.files import resolve_hadoop_path


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def corpus(odd):
    return select_corpus(odd.table("articles"), odd.tokenizer)


def count_operators(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def test_vocabulary_tokenizes_once_in_jvm_and_shuffles_once(plan, odd, corpus):
    plan_text = plan(choose_vocabulary(compute_term_statistics(corpus), odd.config))
    assert plan_text.count("regexp_extract_all") == plan_text.count("sort_array") == 1
    assert "Python" not in plan_text
    assert (
        count_operators(plan_text, "Exchange")
        == count_operators(plan_text, "TakeOrderedAndProject")
        == 1
    )
    assert (
        "ReadSchema: struct<text:string>" in plan_text
        and "[IsNotNull(text)]" in plan_text
    )


def test_scoring_uses_single_python_udf_without_shuffle(plan, odd, corpus):
    plan_text = plan(
        score(corpus, odd.current.model).filter("has_signal AND probability > 0.5")
    )
    assert (
        plan_text.count("regexp_extract_all")
        == count_operators(plan_text, "ArrowEvalPython")
        == 1
    )
    assert count_operators(plan_text, "Exchange") == 0


def test_long_form_features_do_not_shuffle_corpus(plan, odd, corpus):
    plan_text = plan(
        compute_term_weights(
            corpus, odd.models.only("current").vocabularies, "article_id"
        )
    )
    assert (
        count_operators(plan_text, "BroadcastHashJoin") == 1
        and count_operators(plan_text, "Exchange") == 0
    )


def test_model_blocks_are_distributed_without_broadcast_or_shuffle(spark, plan):
    packs = spark.range(9, numPartitions=3).selectExpr("binary(string(id)) AS pack")
    model_blocks = spark.range(4).selectExpr(
        "id AS block", "binary(string(id)) AS masses"
    )
    joined = with_model_blocks(packs, model_blocks)
    assert "Exchange" not in plan(joined)
    assert to_sorted_rows(joined.agg(F.count("pack"), F.count("masses"))) == [
        (9, 3 * 4)
    ]


def test_exemplar_limit_is_applied_before_shuffle(plan, odd, corpus):
    plan_text = plan(
        select_exemplars(score(corpus, odd.current.model), "article_id", 10)
    )
    assert "10, Partial" in plan_text


def test_reading_merged_pages_does_not_shuffle_snapshot(spark, plan, odd, tmp_path):
    pages = PageStore(spark, str(tmp_path)).initialize(odd.table("articles"))
    pages.merge(odd.table("article_edits"))
    assert "BroadcastHashJoin LeftAnti" in plan(pages.pages())


def test_snapshot_uses_bucketed_scan_when_broadcast_is_disabled(
    spark, plan, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_ROWS", 0)
    dataset = replace(odd, spark=spark.newSession())
    dataset.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    pages = PageStore(dataset.spark, str(tmp_path)).initialize(
        dataset.table("articles")
    )
    pages.merge(dataset.table("article_edits"))
    # Spark only uses a bucketed scan when there is no shuffle between the scan and its join.
    for plan_text in (plan(pages.pages()), plan(pages.replaced(0, 1))):
        assert "Bucketed: true" in plan_text and not re.search(
            "Bucketed: false|BroadcastEx", plan_text
        )


@pytest.mark.parametrize("query", [terms.idf_weights, terms.vocabulary_max_df])
def test_corpus_count_materializes_only_term_statistics(spark, odd, query):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    query(spark, odd.folder)
    new_files = set(checkpoint_dir.rglob("part-*")) - existing_files
    assert {tuple(pq.read_schema(file).names) for file in new_files} == {
        ("term", "tf", "df")
    }


def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, plan, odd, monkeypatch
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_ROWS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    features = terms.saved_model_features(session, odd.folder)
    assert "Broadcast" not in plan(features)
    assert_same_rows(features, run_duckdb_query("saved_model_features", odd.folder))


def test_bounded_collect_raises_instead_of_truncating(spark):
    assert len(bounds.collect_bounded(spark.range(3), 3, "rows")) == 3
    for collect in (bounds.collect_bounded, bounds.collect_bounded_arrow):
        with pytest.raises(bounds.TooManyRowsError):
            collect(spark.range(4), 3, "rows")


def test_large_top_n_is_salted_and_exact(spark, plan):
    df = spark.range(9_000).withColumn("part", F.least(F.col("id") % 9, F.lit(1)))
    top_n = top_n_per_group(df, ["part"], [F.desc("id")], 2_000)
    assert "xxhash64" in plan(top_n)
    assert to_sorted_rows(top_n.groupBy("part").agg(F.count("*"), F.min("id"))) == [
        (0, 1_000, 0),
        (1, 2_000, 6_751),
    ]


def test_scan_is_repartitioned_only_when_parallelism_is_low(spark):
    multi_partition = spark.range(100, numPartitions=50)
    single_partition = spark.range(100, numPartitions=1)
    assert ensure_scan_parallelism(multi_partition) is multi_partition
    assert (
        ensure_scan_parallelism(single_partition).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_small_slice_of_large_scan_uses_fewer_partitions(spark):
    assert partitions_per_slice(spark.range(10**6, numPartitions=5_000), 25) == 200
    assert partitions_per_slice(spark.range(10**6, numPartitions=3), 25) == 3


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with temporary_table(spark.range(5)) as table:
        assert table.count() == 5
        file = table.inputFiles()[0]
    fs, path = resolve_hadoop_path(spark, file)
    assert checkpoint_dir in get_checkpoint_folder(spark) and checkpoint_dir in file
    assert not fs.exists(path)
