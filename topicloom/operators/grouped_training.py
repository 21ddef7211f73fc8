"""Train a separate vocabulary and topic model for each group in a corpus.

Groups do not map to Spark tasks: a large group's documents stay distributed across the cluster,
and many groups' models are updated together in one Spark job per step. Groups are processed in
batches (waves) that fit the broadcast budget, so the number of groups is not limited either.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.config import RunConfig
from topicloom.model import (
    MAX_MODEL_CELLS,
    MAX_VOCABULARY_TERMS,
    TERMS_SCHEMA,
    TopicModel,
    Vocabulary,
    union_models,
)
from topicloom.operators.features import encode_by_slot, term_factor
from topicloom.operators.training import TrainingTask, train_tasks
from topicloom.operators.vocabulary import (
    choose_vocabulary,
    inverse_document_frequency,
    compute_term_statistics,
)
from topicloom.plans.bounds import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_bounded_arrow,
)
from topicloom.plans.storage import new_temp_path, materialize

MAX_GROUPS_PER_WAVE = 1_000


def train_by_group(
    corpus: DataFrame,
    config: RunConfig,
    key: str,
    group: str,
    base: TopicModel | None = None,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Train one model per non-null value of ``group``, using only that group's documents.

    ``corpus`` is read several times, so it should be materialized. If ``base`` is given, all groups
    are initialized from its topics, so differences between models come from the data rather than
    random initialization. Pass ``statistics`` to reuse per-group ``compute_term_statistics`` output.

    Returns:
        One row per group and model term: the group, its ``num_docs`` and ``vocab_size``,
        and ``term_id``, ``term``, ``idf`` and ``masses``. A group with no vocabulary has no rows.
    """
    spark = corpus.sparkSession
    documents = corpus.filter(F.col(group).isNotNull()).select(group, key, "tokens")
    statistics = (
        compute_term_statistics(documents, [group])
        if statistics is None
        else statistics
    )
    vocabularies = materialize(
        _build_group_vocabularies(documents, statistics, config, group)
    )
    groups = vocabularies.groupBy(group, "num_docs").agg(
        F.count("*").alias("vocab_size")
    )
    schema = StructType([*groups.schema, *StructType.fromDDL(TERMS_SCHEMA)])

    output_paths = []
    for wave in _batch_groups(groups, config):
        indexed_groups = spark.createDataFrame(
            pa.Table.from_pylist(
                [{**row.asDict(), "slot": i} for i, row in enumerate(wave)]
            ),
            StructType([*groups.schema]).add("slot", "integer"),
        )
        slots = broadcast_if_small(indexed_groups, len(wave))
        terms = vocabularies.join(slots.select(group, "slot"), group).drop("num_docs")
        slot_vocabularies = _collect_vocabularies_by_slot(terms, len(wave))
        tasks = [
            TrainingTask.over(vocabulary, config, base)
            for vocabulary in slot_vocabularies
        ]
        encoded = encode_by_slot(spark, slot_vocabularies).alias("features")
        features = documents.join(slots.select(group, "slot"), group).select(
            "slot", key, encoded
        )
        models = union_models(
            spark, dict(enumerate(train_tasks(features, key, tasks))), "slot"
        )
        output_paths.append(new_temp_path(spark, "group-models"))
        models.join(slots, "slot").select(*schema.names).write.parquet(output_paths[-1])
    return spark.read.schema(schema).parquet(*output_paths)


def _build_group_vocabularies(
    documents: DataFrame, statistics: DataFrame, config: RunConfig, group: str
) -> DataFrame:
    doc_counts = materialize(
        documents.groupBy(group).agg(F.count("*").alias("num_docs"))
    )
    statistics = statistics.join(broadcast_if_small(doc_counts), group)
    vocabularies = choose_vocabulary(statistics, config, F.col("num_docs"), [group])
    factor = term_factor(
        inverse_document_frequency(F.col("df"), F.col("num_docs")), config
    )
    return vocabularies.select(
        group, "num_docs", "term_id", "term", factor.alias("idf")
    )


def _batch_groups(groups: DataFrame, config: RunConfig) -> Iterator[list[Row]]:
    """Stream the group summary rows to the driver and batch them into waves that fit the budget."""
    max_terms = min(MAX_BROADCAST_ROWS, MAX_MODEL_CELLS // config.num_topics)
    wave, num_terms = [], 0
    for row in groups.toLocalIterator():
        if wave and (
            len(wave) == MAX_GROUPS_PER_WAVE or num_terms + row.vocab_size > max_terms
        ):
            yield wave
            wave, num_terms = [], 0
        wave.append(row)
        num_terms += row.vocab_size
    if wave:
        yield wave


def _collect_vocabularies_by_slot(terms: DataFrame, num_slots: int) -> list[Vocabulary]:
    table = collect_bounded_arrow(
        terms.select("slot", "term_id", "term", "idf"),
        MAX_VOCABULARY_TERMS,
        "terms in a wave",
    )
    return [
        Vocabulary.from_arrow(table.filter(pc.field("slot") == slot))
        for slot in range(num_slots)
    ]
