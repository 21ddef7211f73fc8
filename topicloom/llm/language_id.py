"""Word-level language identification that detects code-switching within a text.

Labels exist only at the document level, so the CRF learns its transitions from spliced passages of
a bounded sample, some of which cross languages. Inference processes every word of every text in a
single pass, with a broadcast model and no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.batches import lengths_to_offsets, ragged_indices, slice_bounds
from topicloom.llm.word_crf import WordCrf, EncodedTexts
from topicloom.plans.bounds import collect_bounded, collect_bounded_arrow
from topicloom.plans.layout import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Size budget for one forward-backward pass: bytes of text times number of languages.
SLICE_CELLS = 1 << 23
PASSAGES_PER_SEQUENCE = 4
SEQUENCES_PER_STEP = 64
# Initial oversampling ratio, and the growth factor for a fraction that yields too few documents.
OVERSAMPLING_FACTOR = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the CRF.

    Attributes:
        sample_size: Maximum number of labelled training documents. They are sampled by text hash,
            with an equal quota per language.
        sample_characters: Maximum length of each document's excerpt, taken at a hash-based offset.
        passage_words: Mean length of the passages that are spliced into training sequences.
        switch_chance: Probability of resampling the language for the next passage.
        steps, step_size: Number of AdaGrad mini-batches and the initial learning rate.
        feature_bits: Features are hashed to ``2 ** feature_bits`` weights per language.
    """

    sample_size: int = 4_000
    sample_characters: int = 1_500
    passage_words: int = 12
    switch_chance: float = 0.5
    steps: int = 100
    step_size: float = 0.3
    feature_bits: int = 17
    seed: int = 0


def fit_language_model(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> WordCrf:
    """Train the model on rows that have a label and at least one letter, skipping the rest.

    With no such rows, the model has no languages. More than ``MAX_LANGUAGES`` raises an error.
    """
    sample = sample_training_documents(labelled, config, text_column, label_column)
    words = EncodedTexts.of(sample["text"].combine_chunks())
    nonempty_indices = np.flatnonzero(words.per_text)
    languages, labels = np.unique(
        sample["lang"].to_numpy()[nonempty_indices], return_inverse=True
    )
    model = WordCrf.blank(tuple(languages), config.feature_bits)
    if len(languages) < 2:
        return model
    accumulators = [
        np.full_like(params, 1e-2) for params in (model.weights, model.transitions)
    ]
    for batch, targets in _spliced_batches(words, nonempty_indices, labels, config):
        gradients = model.gradients(batch, targets)
        for params, gradient, sum_squares in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            nonzero = np.flatnonzero(gradient)
            sum_squares.flat[nonzero] += gradient.flat[nonzero] ** 2
            params.flat[nonzero] += (
                config.step_size
                * gradient.flat[nonzero]
                / sum_squares.flat[nonzero] ** 0.5
            )
    return model


def identify_languages(
    documents: DataFrame,
    model: WordCrf,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, dominant language (``lang_pred``) and its share of words (``score``).

    Texts that are null or have no letters get 'und' and 0, as do all texts if the model has no
    languages. Long texts are not truncated, and ties go to the language that sorts first. Rows are
    scored independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    prediction = main_language(documents.sparkSession, model, text_column).alias(
        "judged"
    )
    return documents.select(F.col(id_column).alias("id"), prediction).select(
        F.col("id").alias(id_column), "judged.lang_pred", "judged.score"
    )


def main_language(spark: SparkSession, model: WordCrf, text: Column | str) -> Column:
    """Return the ``identify_languages`` prediction for a text as a struct, adding ``n_words``."""
    language_names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def summarize(words: EncodedTexts, marginals: np.ndarray) -> pa.Array:
        nonempty_indices = np.flatnonzero(words.per_text)
        proportions = np.zeros((len(words.per_text), len(language_names)))
        sums = np.add.reduceat(
            marginals, lengths_to_offsets(words.per_text)[nonempty_indices], dtype=float
        )
        proportions[nonempty_indices, :-1] = (
            sums / words.per_text[nonempty_indices, None]
        )
        scores = proportions.max(axis=1).clip(max=1).round(4)
        predictions = pa.array(
            language_names[np.where(scores > 0, proportions.argmax(axis=1), -1)],
            pa.string(),
        )
        columns = [predictions, scores, words.per_text]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_words"])

    schema = "struct<lang_pred string, score double, n_words long>"
    return _make_marginals_udf(spark, model, summarize, schema)(text)


def word_languages(spark: SparkSession, model: WordCrf, text: Column | str) -> Column:
    """Return a text's words in order, each with its most likely ``lang`` and its ``probability``."""
    language_names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def label_words(words: EncodedTexts, marginals: np.ndarray) -> pa.Array:
        padded = np.column_stack([marginals, np.zeros(len(marginals))])
        predictions = pa.array(language_names[padded.argmax(axis=1)], pa.string())
        columns = [words.distinct.take(words.numbers), predictions, padded.max(axis=1)]
        labelled = pa.StructArray.from_arrays(columns, ["word", "lang", "probability"])
        return pa.ListArray.from_arrays(lengths_to_offsets(words.per_text), labelled)

    schema = "array<struct<word string, lang string, probability double>>"
    return _make_marginals_udf(spark, model, label_words, schema)(text)


def _make_marginals_udf(
    spark: SparkSession,
    model: WordCrf,
    postprocess: Callable[[EncodedTexts, np.ndarray], pa.Array],
    schema: str,
) -> Callable[[Column | str], Column]:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        crf, results = WordCrf(*broadcast_model.value), []
        for start, end in slice_bounds(
            texts, SLICE_CELLS // max(len(crf.languages), 4)
        ):
            words = EncodedTexts.of(texts[start:end])
            marginals = np.zeros((len(words.numbers), len(crf.languages)))
            results.append(
                postprocess(
                    words, crf.marginals(words) if marginals.size else marginals
                )
            )
        return pa.concat_arrays(results)

    return lambda text: predict(F.make_valid_utf8(text))


def sample_training_documents(
    labelled: DataFrame, config: TrainingConfig, text_column: str, label_column: str
) -> pa.Table:
    """Return a stratified sample of ``lang`` labels and ``text`` excerpts in deterministic order.

    Selects the distinct texts with the smallest hashes per language. Rows are filtered by a hash
    threshold during the scan, so the shuffle does not grow with the corpus. The threshold is raised
    for any language that misses its quota because of duplicates or texts without letters.
    """
    rows = labelled.select(
        F.col(label_column).cast("string").alias("lang"),
        F.make_valid_utf8(F.col(text_column).cast("string")).alias("text"),
    ).filter(F.col("lang").isNotNull())
    counts = collect_bounded(rows.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    quota = max(1, config.sample_size // max(len(counts), 1))
    fractions = {
        language: OVERSAMPLING_FACTOR * quota / count for language, count in counts
    }

    sample_hash = F.xxhash64(F.lit(config.seed), "text")
    num_offsets = F.greatest(F.length("text") - config.sample_characters, F.lit(0)) + 1
    excerpt = F.substr(
        "text", F.pmod(sample_hash, num_offsets) + 1, F.lit(config.sample_characters)
    )
    excerpts = rows.select("lang", sample_hash.alias("draw"), excerpt.alias("text"))
    while True:
        candidates = excerpts.filter(
            _is_sampled(fractions) & F.col("text").rlike(r"\p{L}")
        ).distinct()
        selected = top_n_per_group(candidates, ["lang"], ["draw"], quota)
        sample = collect_bounded_arrow(
            selected, quota * len(counts), "sampled documents"
        )
        sample_counts = Counter(sample["lang"].to_pylist())
        below_quota = [
            name
            for name, fraction in fractions.items()
            if sample_counts[name] < quota and fraction < 1
        ]
        if not below_quota:
            return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
        fractions |= {
            name: OVERSAMPLING_FACTOR * fractions[name] for name in below_quota
        }


def _is_sampled(fractions: dict[str, float]) -> Column:
    """Check whether a row's normalized ``draw`` hash is within its language's sampling fraction."""
    fraction_by_language = F.create_map(*map(F.lit, chain(*fractions.items()))).cast(
        "map<string, double>"
    )
    return F.col("draw") / 2.0**64 + 0.5 <= fraction_by_language[F.col("lang")]


def _spliced_batches(
    words: EncodedTexts,
    nonempty_indices: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> Iterator[tuple[EncodedTexts, np.ndarray]]:
    """Yield mini-batches of sequences spliced from random passages, with per-word language labels.

    Args:
        nonempty_indices, labels: Indices of the texts that have words, and their language ids,
            which must be in ascending order.
    """
    rng = np.random.default_rng(config.seed)
    text_starts = lengths_to_offsets(words.per_text)
    language_starts = lengths_to_offsets(np.bincount(labels))
    shape = (SEQUENCES_PER_STEP, PASSAGES_PER_SEQUENCE)
    for _ in range(config.steps):
        languages = rng.integers(len(language_starts) - 1, size=shape)
        last_switch = np.where(
            rng.random(shape) < config.switch_chance, np.arange(shape[1]), 0
        )
        languages = np.take_along_axis(
            languages, np.maximum.accumulate(last_switch, 1), 1
        ).ravel()
        text_indices = nonempty_indices[
            rng.integers(language_starts[languages], language_starts[languages + 1])
        ]
        target_lengths = rng.geometric(1 / config.passage_words, len(text_indices))
        lengths = np.minimum(target_lengths, words.per_text[text_indices])
        starts = text_starts[text_indices] + rng.integers(
            words.per_text[text_indices] - lengths + 1
        )
        passage_indices, offsets = ragged_indices(lengths)
        vocab_indices, word_ids = np.unique(
            words.numbers[starts[passage_indices] + offsets], return_inverse=True
        )
        sequence_lengths = lengths.reshape(shape).sum(axis=1)
        yield EncodedTexts(
            words.distinct.take(vocab_indices), word_ids, sequence_lengths
        ), languages[passage_indices]
