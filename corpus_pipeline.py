"""Five-stage pipeline that turns raw documents into a tokenized, source-mixed corpus.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. Intermediate results are written to Parquet, so losing an executor only affects the current
stage. Every stage accepts empty tables, nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.byte_bpe import Codec, encode
from topicloom.llm.exact_dedup import deduplicate
from topicloom.llm.language_id import fit_language_model, main_language
from topicloom.llm.mixing import mixed_stream, schedule_sources
from topicloom.llm.near_dedup import find_near_duplicates
from topicloom.llm.rows import filter_kept_documents
from topicloom.plans.layout import ensure_scan_parallelism
from topicloom.plans.storage import ScratchSpace, store
from topicloom.sources.tables import table_path

MIN_LANGUAGE_SHARE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single labelled language accounts for at least half the words.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training. If all labels are null, no language can be scored and every text with a letter is kept.
    """
    model = fit_language_model(docs)
    prediction = main_language(spark, model, "text")
    condition = (
        prediction["score"] >= MIN_LANGUAGE_SHARE
        if model.languages
        else prediction["n_words"] > 0
    )
    return ensure_scan_parallelism(docs).filter(condition)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null text is treated as empty."""
    return filter_kept_documents(docs, deduplicate(ensure_scan_parallelism(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts are kept."""
    return filter_kept_documents(
        docs, find_near_duplicates(ensure_scan_parallelism(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources at their target weights, downsampling the large ones.

    Rows are returned in schedule order. Rows with a null source are treated as a single source.
    """
    return mixed_stream(schedule_sources(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of their decoded text, in input order.

    Null or empty text produces no tokens.
    """
    encoded = encode(docs, Codec.load(spark), ["token_ids", "decoded"])
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
