"""Online variational LDA (Hoffman, Blei and Bach, 2010) as a series of Spark aggregations.

Each step distributes the topics to the executors, runs inference on one mini-batch, sums the
expected term counts, and updates the topics toward that sum. The jobs here need four features that
MLlib's estimator lacks: warm starts from a saved model, snapshots between steps, training multiple
models in one pass, and mini-batches sampled by document key so that results do not depend on
partitioning.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.bags import SLICE_ENTRIES, iter_bag_slices
from topicloom.functions.blocks import (
    SUMS_SCHEMA,
    Batches,
    BatchStatistics,
    split_into_blocks,
    merge_sums,
    aggregate_model_statistics,
)
from topicloom.functions.variational import Posterior, Topics, expected_log, trigamma
from topicloom.model import MAX_MODEL_CELLS, TopicModel, Vocabulary, check_model_size
from topicloom.operators import model_blocks
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.mini_batches import SlotFeatures, store_batches, unpack_batches
from topicloom.plans.layout import partitions_per_slice
from topicloom.plans.storage import ScratchSpace

# Initial masses are drawn from a gamma distribution with mean 1 and this shape.
INITIAL_SHAPE = 100.0
# Partial sums up to this many cells are collected directly; larger ones are reduced on the cluster.
# Models that exceed this limit also stay on the cluster between training steps.
MAX_FETCHED_CELLS = 1 << 20
# Target number of partial-sum cells per reduce task.
CELLS_PER_REDUCER = 1 << 20
# Maximum entries a Spark task buffers across all models while batching each model's documents.
MAX_BUFFERED_ENTRIES = 1 << 22


@dataclass(frozen=True)
class TrainingTask:
    """The initial state and configuration of one model to train."""

    start: TopicModel
    config: RunConfig

    @classmethod
    def over(
        cls, vocabulary: Vocabulary, config: RunConfig, base: TopicModel | None = None
    ) -> TrainingTask:
        """Create a task that warm-starts from ``base`` if given, or else from random topics."""
        if base is None:
            return cls(initialize_model(vocabulary, config), config)
        return cls(warm_start(base, vocabulary, config), config)


def initialize_model(vocabulary: Vocabulary, config: RunConfig) -> TopicModel:
    """Create a model with near-uniform random topics and both priors set to ``1 / num_topics``."""
    shape = (len(vocabulary), config.num_topics)
    check_model_size(*shape)
    masses = np.random.default_rng(config.seed).gamma(
        INITIAL_SHAPE, 1 / INITIAL_SHAPE, shape
    )
    prior = 1.0 / config.num_topics
    return TopicModel(vocabulary, masses, np.full(config.num_topics, prior), prior)


def warm_start(
    base: TopicModel, vocabulary: Vocabulary, config: RunConfig
) -> TopicModel:
    """Initialize a model for a new vocabulary, reusing the masses of terms present in ``base``."""
    random_model = initialize_model(
        vocabulary, replace(config, num_topics=base.num_topics)
    )
    base_ids = (
        pc.index_in(vocabulary.terms, base.vocabulary.terms).fill_null(-1).to_numpy()
    )
    masses = np.where(
        base_ids[:, None] >= 0, base.masses[base_ids], random_model.masses
    )
    return TopicModel(vocabulary, masses, base.doc_prior, base.term_prior)


def train(
    corpus: PreparedCorpus, config: RunConfig, base: TopicModel | None = None
) -> TopicModel:
    """Train a topic model, warm-starting from ``base`` if given. An empty vocabulary is an error."""
    task = TrainingTask.over(corpus.vocabulary, config, base)
    return train_tasks(corpus.features(), corpus.key, [task])[0]


def train_variants(
    corpus: PreparedCorpus, configs: Sequence[RunConfig]
) -> list[TopicModel]:
    """Train one model per config on the same features, sharing each step's Spark job."""
    tasks = [TrainingTask.over(corpus.vocabulary, config) for config in configs]
    return train_tasks(corpus.features(), corpus.key, tasks)


def train_tasks(
    features: DataFrame, key: str, tasks: Sequence[TrainingTask]
) -> list[TopicModel]:
    """Train all tasks to completion. See ``train_snapshots`` for the arguments."""
    last_step = max(task.config.max_iterations for task in tasks)
    return train_snapshots(features, key, tasks, [last_step])[last_step]


def train_snapshots(
    features: DataFrame, key: str, tasks: Sequence[TrainingTask], steps: Collection[int]
) -> dict[int, list[TopicModel]]:
    """Train multiple models together and return their snapshots after each step in ``steps``.

    All mini-batches are sampled in one pass and stored in step order, so each step reads only its
    own documents instead of resampling the whole corpus.

    Args:
        features: Documents with ``features`` encoded using the tasks' vocabulary. If there is a
            ``slot`` column, each document trains only the task at that index; otherwise it trains
            all tasks.
        key: Unique document key column, used to assign documents to mini-batches.
    """
    spark = features.sparkSession
    is_large = _count_model_cells([task.start for task in tasks]) > MAX_FETCHED_CELLS
    idf_broadcast = spark.sparkContext.broadcast(
        [task.start.vocabulary.idf for task in tasks]
    )

    def read_features(batches: Batches) -> SlotFeatures:
        return unpack_batches(batches, idf_broadcast.value)

    with ScratchSpace(spark) as scratch:
        batches = store_batches(features, key, [task.config for task in tasks], scratch)
        train_fn = _train_on_cluster if is_large else _train_by_broadcast
        return train_fn(
            batches,
            read_features,
            tasks,
            steps,
            partitions_per_slice(batches, max(steps)),
        )


def _train_by_broadcast(
    batches: DataFrame,
    read: Callable[[Batches], SlotFeatures],
    tasks: Sequence[TrainingTask],
    steps: Collection[int],
    partitions: int,
) -> dict[int, list[TopicModel]]:
    """Train small models by broadcasting them and collecting their statistics at each step."""
    models, snapshots = [task.start for task in tasks], {}
    for step in range(1, max(steps) + 1):
        batch = batches.filter(F.col("step") == step).select("pack")
        statistics = _fetch_statistics(batch, read, models, partitions)
        models = [
            apply_online_update(
                model, batch_stats, 1 / task.config.subsampling_rate, task.config, step
            )
            for model, batch_stats, task in zip(models, statistics, tasks, strict=True)
        ]
        if step in steps:
            snapshots[step] = models
    return snapshots


def _train_on_cluster(
    batches: DataFrame,
    read: Callable[[Batches], SlotFeatures],
    tasks: Sequence[TrainingTask],
    steps: Collection[int],
    partitions: int,
) -> dict[int, list[TopicModel]]:
    """Train large models by rewriting their block table at each step, collecting only snapshots."""
    spark = batches.sparkSession
    initial_models = [task.start for task in tasks]
    blocks = split_into_blocks(model.masses.shape for model in initial_models)
    num_cells = _count_model_cells(initial_models)
    settings = [(task.start.term_prior, task.config) for task in tasks]

    def sum_partition(rows: Batches) -> Batches:
        topics, packs = model_blocks.split_models_and_packs(rows, blocks)
        return _compute_partial_sums(read(packs), topics)

    def update_block(
        step: int,
        slot: int,
        masses: np.ndarray,
        doc_prior: np.ndarray,
        batch_stats: BatchStatistics,
    ) -> tuple[np.ndarray, np.ndarray]:
        term_prior, config = settings[slot]
        scale = 1 / config.subsampling_rate
        return _update_parameters(
            masses, doc_prior, term_prior, batch_stats, scale, config, step
        )

    snapshots = {}
    with ExitStack() as stack:
        topics = [model.for_tasks() for model in initial_models]
        model_table = model_blocks.store_blocks(
            spark, topics, blocks, stack.enter_context(ScratchSpace(spark))
        )
        for step in range(1, max(steps) + 1):
            batch = (
                batches.filter(F.col("step") == step)
                .select("pack")
                .coalesce(partitions)
            )
            sums = model_blocks.with_model_blocks(batch, model_table).mapInArrow(
                sum_partition, SUMS_SCHEMA
            )
            rows = _repartition_by_block(
                sums.unionByName(model_table, allowMissingColumns=True),
                partitions,
                num_cells,
            )
            update_partition = partial(
                model_blocks.update_blocks, partial(update_block, step), blocks
            )
            # Release the previous step's table once the new one has been written.
            with stack.pop_all():
                scratch = stack.enter_context(ScratchSpace(spark))
                model_table = scratch.store(
                    rows.mapInArrow(update_partition, model_blocks.MODEL_SCHEMA)
                )
            if step in steps:
                topics = model_blocks.assemble_topics(
                    model_table.toArrow().to_batches(), blocks
                )
                snapshots[step] = [
                    replace(
                        model, masses=params["masses"], doc_prior=params["doc_prior"]
                    )
                    for model, params in zip(initial_models, topics, strict=True)
                ]
    return snapshots


def compute_batch_statistics(
    batch: DataFrame, models: Sequence[TopicModel], partitions: int
) -> list[BatchStatistics]:
    """Run inference on each row's ``features`` with ``models[slot]`` and sum the statistics.

    The data collected to the driver is bounded by the larger of the combined model size and
    MAX_FETCHED_CELLS, regardless of the number of documents or ``partitions``.
    """
    return _fetch_statistics(
        batch.select("slot", "features"), _split_by_slot, models, partitions
    )


def _fetch_statistics(
    batch: DataFrame,
    read: Callable[[Batches], SlotFeatures],
    models: Sequence[TopicModel],
    partitions: int,
) -> list[BatchStatistics]:
    num_cells = _count_model_cells(models)
    blocks = split_into_blocks(model.masses.shape for model in models)
    topics_broadcast = batch.sparkSession.sparkContext.broadcast(
        [model.for_tasks() for model in models]
    )

    def sum_partition(batches: Batches) -> Batches:
        return _compute_partial_sums(read(batches), topics_broadcast.value)

    sums = batch.coalesce(partitions).mapInArrow(sum_partition, SUMS_SCHEMA)
    if partitions * num_cells > MAX_FETCHED_CELLS:
        repartitioned = _repartition_by_block(sums, partitions, num_cells)
        sums = repartitioned.mapInArrow(partial(merge_sums, blocks), SUMS_SCHEMA)
    try:
        return aggregate_model_statistics(sums.toArrow(), blocks)
    finally:
        topics_broadcast.destroy()


def apply_online_update(
    model: TopicModel,
    batch_stats: BatchStatistics,
    scale: float,
    config: RunConfig,
    step: int,
) -> TopicModel:
    """Update a model from one batch's statistics; a batch without signal is a no-op.

    ``scale`` is the number of corpus documents represented by each document in the batch.
    """
    masses, doc_prior = _update_parameters(
        model.masses,
        model.doc_prior,
        model.term_prior,
        batch_stats,
        scale,
        config,
        step,
    )
    return replace(model, masses=masses, doc_prior=doc_prior)


def _update_parameters(
    masses: np.ndarray,
    doc_prior: np.ndarray,
    term_prior: float,
    batch_stats: BatchStatistics,
    scale: float,
    config: RunConfig,
    step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return updated masses for any term range and the document prior; see ``apply_online_update``."""
    if batch_stats.num_docs == 0:
        return masses, doc_prior
    step_size = config.step_size(step)
    target = term_prior + scale * batch_stats.term_counts
    if config.learn_doc_prior:
        candidate_prior = doc_prior + step_size * _newton_direction(
            doc_prior, batch_stats
        )
        doc_prior = candidate_prior if candidate_prior.min() > 0 else doc_prior
    return (1 - step_size) * masses + step_size * target, doc_prior


def _newton_direction(prior: np.ndarray, batch_stats: BatchStatistics) -> np.ndarray:
    """Compute the Newton step for a prior (Minka, "Estimating a Dirichlet Distribution", 2000)."""
    gradient = batch_stats.log_mixtures / batch_stats.num_docs - expected_log(prior)
    inverse_curvature = 1.0 / trigamma(prior)
    correction = (
        gradient
        @ inverse_curvature
        / (inverse_curvature.sum() - 1.0 / trigamma(prior.sum()))
    )
    return (gradient - correction) * inverse_curvature


def _count_model_cells(models: Sequence[TopicModel]) -> int:
    num_cells = sum(model.masses.size for model in models)
    if num_cells > MAX_MODEL_CELLS:
        raise ValueError(
            f"Models of {num_cells:,} cells in all are too large to train together"
        )
    return num_cells


def _repartition_by_block(
    rows: DataFrame, partitions: int, num_cells: int
) -> DataFrame:
    """Distribute blocks evenly, scaling the reducer count to the size of the partial sums."""
    num_reducers = min(partitions, -(-partitions * num_cells // CELLS_PER_REDUCER))
    return rows.repartitionById(num_reducers, F.col("block").cast("int"))


def _split_by_slot(batches: Batches) -> SlotFeatures:
    for batch in batches:
        for slot in pc.unique(batch["slot"]).to_pylist():
            yield slot, batch["features"].filter(pc.equal(batch["slot"], slot))


def _coalesce_slot_features(chunks: SlotFeatures) -> SlotFeatures:
    """Concatenate each slot's small feature chunks to amortize the per-call cost of inference."""
    buffers = defaultdict(list)
    entry_counts = Counter()
    total_entries = 0
    for slot, features in chunks:
        num_entries = len(features.field("term_ids").flatten())
        buffers[slot].append(features)
        entry_counts[slot] += num_entries
        total_entries += num_entries
        while (
            entry_counts[slot] >= SLICE_ENTRIES // 2
            or total_entries > MAX_BUFFERED_ENTRIES
        ):
            largest_slot = max(entry_counts, key=entry_counts.get)
            total_entries -= entry_counts.pop(largest_slot)
            yield largest_slot, pa.concat_arrays(buffers.pop(largest_slot))
    for slot, remaining in buffers.items():
        yield slot, pa.concat_arrays(remaining)


def _compute_partial_sums(chunks: SlotFeatures, topics: Sequence[Topics]) -> Batches:
    """Yield a partition's partial sums: one row per block of each model it has documents for."""
    sums: dict[int, BatchStatistics] = {}
    for slot, features in _coalesce_slot_features(chunks):
        if slot not in sums:
            sums[slot] = BatchStatistics.empty(topics[slot]["masses"].shape)
        for bags in iter_bag_slices(features):
            _accumulate(sums[slot], Posterior(bags, topics[slot]))
    blocks = split_into_blocks(model["masses"].shape for model in topics)
    for block_id, block in enumerate(blocks):
        if block.slot in sums:
            yield sums[block.slot].to_row(block_id, block.terms)


def _accumulate(sums: BatchStatistics, posterior: Posterior) -> None:
    concentrations = posterior.concentration[posterior.has_signal]
    sums.term_counts[posterior.bags.terms] += posterior.term_counts()
    sums.log_mixtures += expected_log(concentrations).sum(axis=0)
    sums.num_docs += len(concentrations)
