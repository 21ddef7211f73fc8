"""Tests for sampling language-ID training documents, using a full sort as the reference."""

from pyspark.sql import functions as F

from topicloom.llm.language_id import TrainingConfig, sample_training_documents


def test_samples_distinct_texts_with_smallest_hashes_per_language(spark):
    eligible_texts = {
        "even": [f"plain {n}" for n in range(300)],
        "crowded": [f"rare {n}" for n in range(12)] + ["one copied text"] * 200,
        "small": ["first", "second"],
    }
    rows = [(lang, text) for lang, texts in eligible_texts.items() for text in texts]
    rows += [("crowded", str(n)) for n in range(100)] + [
        (None, "no label"),
        ("blank", None),
    ]
    docs = spark.createDataFrame(rows, "lang string, text string")
    hashes = dict(docs.select("text", F.xxhash64(F.lit(0), "text")).collect())

    sample = sample_training_documents(
        docs, TrainingConfig(sample_size=40), "text", "lang"
    )

    assert [(row["lang"], row["text"]) for row in sample.to_pylist()] == [
        (lang, text)
        for lang in sorted(eligible_texts)
        for text in sorted(set(eligible_texts[lang]), key=hashes.get)[:10]
    ]
