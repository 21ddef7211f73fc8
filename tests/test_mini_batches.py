"""Tests for mini-batch sampling and storage size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicloom import RunConfig
from topicloom.functions.sampling import is_sampled
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.mini_batches import store_batches, unpack_batches
from topicloom.plans.storage import ScratchSpace


def config(seed=42, steps=3):
    return RunConfig(seed=seed, max_iterations=steps, subsampling_rate=0.5)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build 2,000 100-term documents in one partition. The first repeats a term 70,000 times."""
    terms_expr = "transform(sequence(0, 99), i -> string((id + 7 * i) % 3000))"
    tokens_expr = (
        f"concat({terms_expr}, array_repeat('0', if(id = 0, 70000, 0))) AS tokens"
    )
    documents = spark.range(2_000, numPartitions=1).selectExpr("id", tokens_expr)
    return PreparedCorpus.fit_stored(documents, RunConfig(min_df=1), "id")


def test_stored_batches_round_trip_sampled_features_per_model(spark, corpus):
    configs = [
        config(),
        config(seed=1, steps=2),
        RunConfig(max_iterations=1, subsampling_rate=1.0),
    ]
    features = corpus.features().filter("id < 200")
    with ScratchSpace(spark) as scratch:
        batches = store_batches(features, "id", configs, scratch)
        for step in (1, 2, 3):
            record_batches = (
                batches.filter(F.col("step") == step).toArrow().to_batches()
            )
            unpacked = unpack_batches(record_batches, [corpus.vocabulary.idf] * 3)
            actual = Counter(
                (model_index, str(bag))
                for model_index, bags in unpacked
                for bag in bags.to_pylist()
            )
            expected = Counter(
                (model_index, str(row.features.asDict()))
                for model_index, cfg in enumerate(configs)
                if step <= cfg.max_iterations
                for row in features.filter(
                    is_sampled(
                        cfg.subsampling_rate,
                        "id",
                        F.lit(cfg.seed).cast("long"),
                        F.lit(step),
                    )
                ).collect()
            )
            assert actual == expected


def test_models_with_same_seed_share_compact_evenly_partitioned_batches(spark, corpus):
    with ScratchSpace(spark) as scratch:
        batches = store_batches(
            corpus.features().filter("id > 0"), "id", [config()] * 3, scratch
        )
        pack_sizes = batches.select(
            F.input_file_name().alias("file"), F.length("pack").alias("size")
        )
        sizes = [size for _, size in pack_sizes.groupBy("file").sum("size").collect()]
    sampled_entries = 3 * 0.5 * 2_000 * 100
    assert sum(sizes) < 4 * sampled_entries
    assert len(sizes) == 3 * spark.sparkContext.defaultParallelism and max(
        sizes
    ) < 1.5 * min(sizes)
