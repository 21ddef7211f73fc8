"""Load stop lists as a table of ``lang`` and ``word``, and build a tokenizer from their union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.text import Tokenizer
from topicloom.plans.bounds import collect_bounded
from topicloom.sources.files import Folder
from topicloom.sources.tables import SCHEMAS

MAX_STOP_LIST_LINES = 200_000

# Languages for which Spark bundles a stop list, keyed by ISO 639-1 code.
SPARK_LISTS = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}

# A basic list of common Indonesian function words, since Spark has no Indonesian stop list.
INDONESIAN_STOP_WORDS = """
    ada adalah agar akan aku anda antara apa apabila atas atau bagaimana bagi bahkan bahwa banyak
    beberapa begitu belum berbagai bila bisa boleh bukan dalam dan dapat dari daripada demikian
    dengan di dia hampir hanya harus hingga ia ialah ini itu jadi jika juga kalau kami kamu karena
    ke kemudian kepada ketika kini kita lagi lain lainnya lalu lebih maka mana masih maupun melalui
    memang menjadi menurut mereka merupakan meski meskipun mungkin namun oleh pada paling para
    pernah pula pun saat saja sama sampai sangat saya sebab sebagai sebelum sebuah secara sedang
    sedangkan sehingga sejak sekitar selain selama seluruh semua sendiri seorang seperti serta
    setelah setiap suatu sudah tanpa telah tentang terhadap termasuk tersebut tetapi tidak untuk
    walaupun yaitu yakni yang
""".split()


def load_bundled_stop_lists(spark: SparkSession, languages: Sequence[str]) -> DataFrame:
    """Load stop lists for the given languages from Spark's defaults or the Indonesian list."""
    rows = [
        (language, word)
        for language in languages
        for word in _load_bundled_list(language)
    ]
    return spark.createDataFrame(rows, SCHEMAS["stop_words"])


def read_stop_list_files(
    spark: SparkSession, folder: str, languages: Sequence[str]
) -> DataFrame:
    """Read only the given languages' stop lists from text files with one word per line.

    The file name up to the first dot must be the language code or full name, e.g. ``id.txt`` or
    ``indonesian``. ``languages`` accepts either form, and ``lang`` contains the form requested.

    Raises:
        FileNotFoundError: A requested language has no file.
    """
    file_names = Folder(spark, folder).glob("*")
    stop_lists = spark.createDataFrame([], SCHEMAS["stop_words"]).limit(0)
    for language in languages:
        matches = [
            name
            for name in file_names
            if _get_language_name(name.split(".")[0]) == _get_language_name(language)
        ]
        if not matches:
            raise FileNotFoundError(
                f"There is no file for the stop list {language!r} in {folder}"
            )
        lines = spark.read.text([f"{folder}/{name}" for name in matches])
        stop_lists = stop_lists.union(lines.select(F.lit(language), "value"))
    return stop_lists


def select_configured_entries(
    stop_lists: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return non-empty entries for the given languages, without normalizing or deduplicating."""
    return stop_lists.filter(F.col("lang").isin(*languages) & (F.col("word") != ""))


def merge_stop_lists(stop_lists: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return one row per ``word``, with its occurrence count in each list as ``n_<language>``."""
    counts = [
        F.count_if(F.col("lang") == code).alias(f"n_{code}") for code in languages
    ]
    return select_configured_entries(stop_lists, languages).groupBy("word").agg(*counts)


def count_entries(stop_lists: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Count occurrences per ``list_name`` and ``word`` as ``n_lines``."""
    entries = select_configured_entries(stop_lists, languages).withColumnRenamed(
        "lang", "list_name"
    )
    return entries.groupBy("list_name", "word").agg(F.count("*").alias("n_lines"))


def load_tokenizer(stop_lists: DataFrame, config: RunConfig) -> Tokenizer:
    """Build a tokenizer using the union of the configured stop lists."""
    entries = select_configured_entries(stop_lists, config.stop_languages).select(
        "word"
    )
    rows = collect_bounded(entries, MAX_STOP_LIST_LINES, "stop list lines")
    return Tokenizer(frozenset(row.word for row in rows), config)


def _get_language_name(language: str) -> str:
    return {"id": "indonesian", **SPARK_LISTS}.get(language, language)


def _load_bundled_list(language: str) -> list[str]:
    name = _get_language_name(language)
    if name == "indonesian":
        return INDONESIAN_STOP_WORDS
    if name not in SPARK_LISTS.values():
        raise ValueError(f"No bundled stop list for {language!r}: supply one as a file")
    return StopWordsRemover.loadDefaultStopWords(name)
