"""Shared inputs for the predefined jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.text import Tokenizer
from topicloom.jobs.topic_run import RunInput, TopicRun
from topicloom.operators.corpus import select_corpus
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.inference import score
from topicloom.operators.topics import top_terms
from topicloom.plans.layout import ensure_scan_parallelism
from topicloom.plans.storage import new_temp_path
from topicloom.sources.csv_corpus import DUMP_SCHEMA, restore_dump_files
from topicloom.sources.files import Folder
from topicloom.sources.model_store import ModelBundle
from topicloom.sources.model_tables import ModelTables
from topicloom.sources.stop_words import load_tokenizer
from topicloom.sources.tables import read_table, stream_table, table_path

ARTICLE_KEY = "article_id"
CURRENT_MODEL = "current"


def is_held_out() -> Column:
    """Return a predicate matching the 20% of articles held out for model validation."""
    return F.col(ARTICLE_KEY) % 5 == 0


@dataclass(frozen=True)
class EncyclopediaDataset:
    """A directory of input tables, with a run config and an optional output directory."""

    spark: SparkSession
    folder: str
    config: RunConfig = field(default_factory=RunConfig)
    output: str | None = None

    def output_path(self, name: str) -> str:
        """Return a stable path under ``output``, or a new temporary path if ``output`` is unset."""
        return (
            f"{self.output}/{name}" if self.output else new_temp_path(self.spark, name)
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def texts(self, name: str = "articles") -> DataFrame:
        """Read a table with enough partitions to tokenize or parse it on all cores."""
        return ensure_scan_parallelism(self.table(name))

    def feed(self) -> DataFrame:
        """Read the change feed as a stream."""
        return stream_table(self.spark, self.folder, "article_edits")

    def dump_files(self) -> str:
        """Restore the archived dump as correctly quoted CSV files and return the new directory."""
        dump_path = new_temp_path(self.spark, "dump")
        restore_dump_files(self.texts("dump_records"), dump_path, DUMP_SCHEMA.names)
        return dump_path

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return load_tokenizer(self.table("stop_words"), self.config)

    @cached_property
    def models(self) -> ModelTables:
        return ModelTables.read(self.spark, self.folder)

    @cached_property
    def current(self) -> ModelBundle:
        """The current production model and its tokenizer."""
        return ModelBundle(self.models.load(CURRENT_MODEL), self.tokenizer)

    def current_top_terms(self) -> DataFrame:
        return top_terms(
            self.models.only(CURRENT_MODEL).terms(), self.config.terms_per_topic
        )

    def corpus(self) -> DataFrame:
        """Return the articles that pass the length and token count filters, with ``tokens``."""
        return select_corpus(self.texts(), self.tokenizer)

    def corpus_size(self) -> int:
        """Return the corpus article count, cached until the articles or the tokenizer change."""
        articles_dir = Folder(self.spark, table_path(self.folder, "articles"))
        cache_key = [articles_dir.signature(), self.tokenizer.digest()]
        cache_dir = Folder(self.spark, self.output_path("corpus"))
        cached = cache_dir.read_json("size.json")
        if cached is None or cached["made_from"] != cache_key:
            cached = {"made_from": cache_key, "size": self.corpus().count()}
            cache_dir.write_json("size.json", cached)
        return cached["size"]

    def prepared_corpus(self) -> PreparedCorpus:
        return PreparedCorpus.fit(self.corpus(), self.config, ARTICLE_KEY)

    def scored(self) -> DataFrame:
        """Score the corpus with the current model."""
        return score(self.corpus(), self.current.model)

    def article_run(self, output: str, resume: bool = True) -> TopicRun:
        """Create a topic run on the articles, resuming from the stages in ``output`` by default."""
        articles_dir = Folder(self.spark, table_path(self.folder, "articles"))
        articles = self.texts().select(ARTICLE_KEY, "text")
        run_input = RunInput(articles_dir.path, articles_dir.signature())
        return TopicRun(
            articles, ARTICLE_KEY, self.tokenizer, output, run_input, resume
        )
