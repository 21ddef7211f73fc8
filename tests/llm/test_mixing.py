"""Tests for source mixing against a sequential earliest-deadline-first reference scheduler."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents
from topicloom.llm import mixing, queries
from topicloom.llm.mixing import MixtureConfig, mixed_stream, schedule_sources
from topicloom.plans.bounds import TooManyRowsError


def reference_schedule(weights, block_counts):
    """Return the source for each slot, stopping when the next source due has no blocks left."""
    served, order = Counter(), []
    while True:
        released = [
            s for s, w in weights.items() if math.floor(served[s] / w) <= len(order)
        ]
        source = min(
            released, key=lambda s: (math.ceil((served[s] + 1) / weights[s]), s or "")
        )
        if served[source] == block_counts[source]:
            return order
        served[source] += 1
        order.append(source)


@pytest.mark.parametrize("epochs", [1, 2])
def test_every_prefix_is_within_one_block_of_target_weights(spark, epochs):
    raw_weights = {"hot": 15, "b": 7, "c": 2, "d": 2, "e": 2, "f": 1, None: 1}
    counts = {
        "hot": 300,
        "b": 40,
        "c": 9,
        "d": 20,
        "e": 20,
        "f": 8,
        None: 9,
        "unwanted": 3,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark, [(i, "ten chars.", None, source) for i, source in enumerate(sources)]
    )
    config = MixtureConfig(
        raw_weights | {"absent": 5}, epochs=epochs, block_size=10, resolution=30
    )
    schedule = schedule_sources(docs, config)
    stream = mixed_stream(schedule).collect()

    weights = {
        source: Fraction(raw_weight, 30) for source, raw_weight in raw_weights.items()
    }
    expected = reference_schedule(
        weights, {source: epochs * count for source, count in counts.items()}
    )
    assert [row.source for row in stream] == expected and len(expected) > 120 * epochs
    served = Counter()
    for num_slots, source in enumerate(expected, start=1):
        served[source] += 1
        assert all(
            abs(served[s] - weight * num_slots) < 1 for s, weight in weights.items()
        )
    assert max(Counter(row.doc_id for row in stream).values()) == epochs
    assert list(stream[0].asDict()) == docs.columns
    assert schedule.filter("epoch = 0").count() == len(sources)


def test_schedules_all_edge_case_rows_regardless_of_order_and_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(60), None, rng.choice("aaab")) for i in range(90)]
    rows += [
        (None, None),
        (None, "", None, ""),
        rows[0],
        rows[0],
        (91, "y" * 300_000, None, "b"),
    ]
    docs = documents(spark, rows)
    config = MixtureConfig(block_size=50, resolution=40)
    scheduled = schedule_sources(docs, config).collect()
    assert_same_rows(
        [row.document[:4] for row in scheduled], docs.select(docs.columns[:4])
    )
    end_offsets = defaultdict(int)
    for row in sorted(scheduled, key=lambda row: row.offset):
        assert (row.offset, row.block) == (
            end_offsets[row.document.source],
            row.offset // 50,
        )
        assert row.size == max(1, len(row.document.text or ""))
        assert row.release <= row.slot < row.deadline
        end_offsets[row.document.source] += row.size

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 9)
    rescheduled = schedule_sources(documents(session, rows[::-1]), config).collect()
    assert sorted(rescheduled, key=repr) == sorted(scheduled, key=repr)


def test_default_weights_downsample_large_sources_without_stopping_at_tiny_source(
    spark,
):
    sources = ["hot"] * 3_600 + list("abcdefgh") * 200 + ["tiny"]
    docs = documents(
        spark, [(i, "ten chars.", None, source) for i, source in enumerate(sources)]
    )
    stream = mixed_stream(
        schedule_sources(docs, MixtureConfig(block_size=20, resolution=1_000))
    )
    output_counts = Counter(row.source for row in stream.select("source").collect())
    assert output_counts.pop("hot") == pytest.approx(
        math.sqrt(3_600 * len(sources) / 10), rel=0.03
    )
    assert output_counts.pop("tiny") == 1 and min(output_counts.values()) >= 196


def test_meets_target_weights_with_many_small_sources_and_one_hot_source(spark):
    rng = random.Random(6)
    counts = {f"s{n}": rng.randint(4, 12) for n in range(2_000)}
    counts["hot"] = sum(counts.values()) // 2
    sources = list(Counter(counts).elements())
    docs = documents(
        spark, [(i, "ten chars.", None, source) for i, source in enumerate(sources)]
    )
    stream = mixed_stream(
        schedule_sources(docs, MixtureConfig(block_size=10), carried=["source"])
    )
    output_counts = Counter(row.source for row in stream.collect())

    mean = len(sources) / len(counts)
    weights = {
        source: min(count, math.sqrt(count * mean)) for source, count in counts.items()
    }
    scale = output_counts.total() / sum(weights.values())
    assert (
        max(
            abs(output_counts[source] - weight * scale)
            for source, weight in weights.items()
        )
        < 1
    )
    assert all(
        output_counts[source] == count
        for source, count in counts.items()
        if count <= mean
    )


def test_schedule_with_skewed_weights_is_independent_of_resolution(spark):
    rng = random.Random(7)
    raw_weights = {f"s{n:02}": round(1.9**n * rng.uniform(50, 100)) for n in range(12)}
    weights = {
        source: Fraction(raw_weight, sum(raw_weights.values()))
        for source, raw_weight in raw_weights.items()
    }
    counts = {
        s: 2 + int(weight * rng.randint(900, 2_000)) for s, weight in weights.items()
    }
    sources = Counter(counts).elements()
    docs = documents(
        spark, [(i, "ten chars.", None, source) for i, source in enumerate(sources)]
    )
    low_res, high_res = (
        schedule_sources(docs, MixtureConfig(raw_weights, block_size=10, resolution=n))
        .sort("slot")
        .collect()
        for n in (1, 3_600)
    )
    assert [
        row.document.source for row in low_res if row.selected
    ] == reference_schedule(weights, counts)
    assert low_res == high_res and len({row.slot for row in low_res}) == sum(
        counts.values()
    )
    for row in low_res:
        weight = weights[row.document.source]
        assert math.floor(row.block / weight) == row.release <= row.slot
        assert row.slot < row.deadline == math.ceil((row.block + 1) / weight)


def test_mixture_ends_when_low_weight_source_is_exhausted(spark):
    sources = ["heavy"] * 12_000 + ["light"]
    docs = documents(
        spark, [(i, "ten chars.", None, source) for i, source in enumerate(sources)]
    )
    schedule = schedule_sources(
        docs, MixtureConfig({"heavy": 0.9998, "light": 0.0002}, block_size=10)
    )
    output_counts = Counter(
        row.source for row in mixed_stream(schedule).select("source").collect()
    )
    assert output_counts == {"heavy": 9_998, "light": 1}


def test_rejects_extreme_weight_ratio(spark):
    docs = documents(spark, [(1, "x", None, "a"), (2, "x", None, "b")])
    with pytest.raises(ValueError):
        schedule_sources(docs, MixtureConfig({"a": 1, "b": 1e-30}))


def test_empty_input(spark):
    assert schedule_sources(documents(spark, [])).isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(TooManyRowsError):
        schedule_sources(documents(spark, [(1, "x", None, "a"), (2, "x", None, "b")]))


def test_schedules_sample_table_without_python_udfs(spark, tiny_tables, python_free):
    rows = queries.source_schedule(spark, tiny_tables).collect()
    assert sorted(row.doc_id for row in rows) == list(range(200))
    assert len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )
    assert all(
        abs((row.slot + 1) * row.target_weight - row.block - 1) < 1 for row in rows
    )


def test_passthrough_columns_do_not_affect_schedule(spark):
    rows = [(n, "x" * (5 + n % 17), ["a", "a", "b", None][n % 4]) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    config = MixtureConfig(block_size=20, resolution=12)
    full = schedule_sources(docs, config)
    projected = schedule_sources(docs, config, carried=["doc_id"])
    schedule_cols = "document.doc_id", "offset", "slot", "selected"
    assert projected.select("document.*").columns == ["doc_id"]
    assert sorted(projected.select(*schedule_cols).collect()) == sorted(
        full.select(*schedule_cols).collect()
    )
