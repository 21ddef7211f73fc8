"""Tests for topic matching and lineage across models."""

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from topicloom.operators.topic_matching import (
    align_topic_ids,
    find_nearest_topics,
    build_topic_lineage,
)
from topicloom.operators.topic_quality import compute_contingency_scores


def make_topic_terms_df(spark, model_column, models):
    """Build term rows from each model's topics, given as strings of equally weighted letters."""
    rows = [
        (name, ord(term), term, [100.0 if term in topic else 1e-6 for topic in topics])
        for name, topics in models.items()
        for term in set("".join(topics))
    ]
    return spark.createDataFrame(rows, [model_column, "term_id", "term", "masses"])


def test_lineage_classifies_all_event_types(spark):
    topics_by_year = {
        2021: ["ab", "cdef", "gh", "ij", "kl", ""],
        2022: ["cd", "ef", "ghij", "ab", "xy", ""],
    }
    lineage = build_topic_lineage(
        make_topic_terms_df(spark, "year", topics_by_year), "year", per_topic=2
    )
    expected = [
        *((2021, "initial", topic, None) for topic in range(5)),
        (2022, "split", 0, 1),
        (2022, "split", 1, 1),
        (2022, "merge", 2, 2),
        (2022, "merge", 2, 3),
        (2022, "continuation", 3, 0),
        (2022, "birth", 4, None),
        (2022, "death", None, 4),
        *((year, "dormant", 5, None) for year in topics_by_year),
    ]
    assert_same_rows(
        lineage.select("year", "event", "topic_id", "previous_topic_id"), expected
    )


def test_lineage_continues_many_uniform_topics_and_flags_low_mass_topic(spark):
    topics = [chr(0x4E00 + topic) for topic in range(80)]
    terms = make_topic_terms_df(spark, "year", {1: topics, 2: topics})
    decayed_masses = F.transform(
        "masses", lambda m, i: F.when(i == 0, m * 0.4 / F.col("year")).otherwise(m)
    )
    lineage = build_topic_lineage(
        terms.withColumn("masses", decayed_masses), "year", 1
    ).filter("year = 2")
    expected = [(topic, "continuation", topic == 0) for topic in range(80)]
    assert_same_rows(lineage.select("topic_id", "event", "is_faint"), expected)


def test_ties_and_disjoint_vocabularies_match_lowest_topic_id(spark):
    models = {"own": ["ab", "bc"], "twins": ["z", "ab", "ab"], "foreign": ["x", "y"]}
    nearest = find_nearest_topics(
        make_topic_terms_df(spark, "model_name", models), "own", per_topic=2
    )
    expected = [("own", 1, 0.5, 1), ("twins", 1, 1.0, 2), ("foreign", 0, 0.0, 0)]
    assert_same_rows(nearest.filter("topic_id = 0").drop("topic_id"), expected, 1e-3)


def test_alignment_restores_permuted_topic_ids(spark, odd):
    original = odd.current.model
    order = np.random.default_rng(0).permutation(original.num_topics)
    permuted = replace(
        original, masses=original.masses[:, order], doc_prior=original.doc_prior[order]
    )
    assert align_topic_ids(spark, permuted, original).digest() == original.digest()


def test_contingency_scores_for_identical_independent_and_constant_labels(spark):
    cells = [
        *(("same", topic, label, 5) for topic, label in enumerate("ab")),
        *(("unrelated", topic, label, 3) for topic in (0, 1) for label in "ab"),
        ("constant", 0, "a", 7),
    ]
    scores = compute_contingency_scores(
        spark.createDataFrame(cells, ["m", "topic", "label", "count"]), "m"
    )
    expected = [
        ("same", 10, 1.0, 1.0),
        ("unrelated", 12, 0.5, 0.0),
        ("constant", 7, 1.0, None),
    ]
    assert_same_rows(scores, expected)
