"""Model persistence and versioning in self-contained folders.

A model folder contains everything needed to score raw text: ``terms``, a Parquet table of the
vocabulary, IDF weights and topic masses, and ``model.json`` with the priors, stop words and config.
``model.json`` is written last and includes a checksum, so a partial save is never loaded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from topicloom.config import RunConfig
from topicloom.functions.text import Tokenizer
from topicloom.model import MAX_MODEL_CELLS, TERMS_SCHEMA, TopicModel
from topicloom.plans.bounds import collect_bounded_arrow
from topicloom.sources.files import Folder

MANIFEST = "model.json"


@dataclass(frozen=True)
class ModelBundle:
    """A model, its tokenizer and JSON-serializable metadata such as training progress."""

    model: TopicModel
    tokenizer: Tokenizer
    notes: dict[str, Any] = field(default_factory=dict)


def save_model(spark: SparkSession, bundle: ModelBundle, path: str) -> ModelBundle:
    """Save a model, overwriting any existing one, and return the reloaded, verified bundle."""
    folder = Folder(spark, path)
    model = bundle.model
    model.to_frame(spark).write.mode("overwrite").parquet((folder / "terms").path)
    folder.write_json(
        MANIFEST,
        {
            "digest": model.digest(),
            "doc_prior": model.doc_prior.tolist(),
            "term_prior": model.term_prior,
            "config": bundle.tokenizer.config.to_dict(),
            "notes": bundle.notes,
            "stop_words": sorted(bundle.tokenizer.stop_words),
        },
    )
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> ModelBundle:
    """Load a model bundle from a folder.

    Raises:
        OSError: The model is missing, is incomplete or fails checksum validation.
    """
    folder = Folder(spark, path)
    manifest = folder.read_json(MANIFEST)
    if manifest is None:
        raise FileNotFoundError(f"There is no complete model at {path}")
    terms = collect_bounded_arrow(
        spark.read.schema(TERMS_SCHEMA).parquet((folder / "terms").path),
        MAX_MODEL_CELLS // len(manifest["doc_prior"]),
        "model terms",
    )
    if terms.num_rows == 0:
        raise OSError(f"The model at {path} has lost its terms")
    model = TopicModel.from_arrow(terms, manifest["doc_prior"], manifest["term_prior"])
    if model.digest() != manifest["digest"]:
        raise OSError(f"The model at {path} does not match its checksum")
    tokenizer = Tokenizer(
        frozenset(manifest["stop_words"]), RunConfig.from_dict(manifest["config"])
    )
    return ModelBundle(model, tokenizer, manifest["notes"])


class ModelHistory:
    """Numbered versions of a model under one folder. The latest complete version is active."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest_version(self) -> int | None:
        """Return the latest fully saved version, or None if there is none."""
        for version in reversed(self._folder.versions(MANIFEST)):
            if self._version(version).read_json(MANIFEST) is not None:
                return version
        return None

    def load(self, version: int) -> ModelBundle:
        return load_model(self._folder.spark, self._version(version).path)

    def latest(self) -> ModelBundle | None:
        version = self.latest_version()
        return None if version is None else self.load(version)

    def publish(self, bundle: ModelBundle) -> ModelBundle:
        """Save a model as the next version. Earlier versions are retained for rollback."""
        version = (self.latest_version() or 0) + 1
        return save_model(self._folder.spark, bundle, self._version(version).path)

    def _version(self, version: int) -> Folder:
        return self._folder / f"version={version}"
