"""Full-table queries for each operator, as functions from ``(spark, data_dir)`` to a DataFrame.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Large outputs are returned as SHA-256
digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.byte_bpe import Codec, encode
from topicloom.llm.exact_dedup import deduplicate
from topicloom.llm.html_extraction import extract_main_text
from topicloom.llm.language_id import fit_language_model, identify_languages
from topicloom.llm.line_dedup import remove_repeated_lines
from topicloom.llm.mixing import schedule_sources
from topicloom.llm.near_dedup import find_near_duplicates
from topicloom.llm.secrets import RULES, scan_secrets
from topicloom.llm.substring_dedup import remove_duplicate_substrings
from topicloom.llm.vector_search import quantize, top_inner_products
from topicloom.plans.layout import ensure_scan_parallelism
from topicloom.sources.tables import table_path

NUM_NEIGHBOURS = 20
PASSAGE_WORDS = 51
QUERY_STRIDE = 20


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result per document.

    A duplicate passage of more than 50 words is retained if it is under the byte threshold.
    ``n_passage_words`` counts the words in all such passages, whether or not they are removed.
    """
    passage_word_count = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        _texts(spark, data_dir), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_word_count.alias("n_passage_words"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a stream position, interleaving sources and downweighting large ones."""
    schedule = schedule_sources(
        _table(spark, data_dir, "documents"), carried=["doc_id", "source"]
    )
    return schedule.select("document.*", "*").drop("document", "epoch")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for every 20th embedding."""
    vectors = _table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, NUM_NEIGHBOURS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line."""
    return remove_repeated_lines(_texts(spark, data_dir)).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("exact_repeats").cast("long").alias("n_exact_removed"),
        F.size("near_repeats").cast("long").alias("n_near_removed"),
        "text",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return deduplicate(_texts(spark, data_dir)).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, stripping navigation, ads, comments and markup."""
    pages = extract_main_text(
        _texts(spark, data_dir, "pages"), "html", "page_id", "url"
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode(
        _texts(spark, data_dir), Codec.load(spark), ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of likely live secrets and examples.

    Base rule spans cover the full regex match, so an assignment's span starts at its keyword.
    Spans from the other rules cover only the secret value.
    """

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def to_span(finding: Column) -> Column:
        start = F.when(finding["is_base"], finding["match_start"]).otherwise(
            finding["start"]
        )
        rule_order = F.array_position(
            F.lit([rule.kind for rule in RULES]), finding["kind"]
        )
        label = F.concat_ws(":", finding["kind"], start, finding["end"])
        return F.struct(
            start.alias("start"), rule_order.alias("rule"), label.alias("label")
        )

    def format_spans(findings: Column | str) -> Column:
        labels = F.sort_array(F.transform(findings, to_span))["label"]
        return F.array_join(labels, ",")

    return scan_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in RULES if rule.is_base),
        F.sha2(format_spans(F.filter("findings", lambda f: f["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from model training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(
        _table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(_texts(spark, data_dir)).drop("text_hash")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return ensure_scan_parallelism(_table(spark, data_dir, name))
