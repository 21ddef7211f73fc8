"""Checkpointed pipeline stages that a resumed run can reuse.

A stage is a Parquet directory. Its manifest is written there after the data and records the
upstream version. A stage is reused only if that version still matches, so a partial write, a config
change or a rebuilt upstream stage triggers recomputation.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topicloom.sources.files import Folder

MANIFEST_FILE = "_stage.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A completed stage: stored rows, metrics (``facts``), version (``stamp``) and reuse flag."""

    rows: DataFrame
    facts: dict[str, Any]
    stamp: str
    reused: bool


def ensure_stage(
    folder: Folder,
    upstream_version: str,
    build: Callable[[], DataFrame],
    get_metrics: Callable[[], dict[str, Any]] = dict,
    allow_reuse: bool = True,
) -> Stage:
    """Return the stage in ``folder``, building it first unless it is complete and up to date.

    Args:
        upstream_version: The upstream stage's ``stamp``, or a fingerprint of the run's input.
        get_metrics: Called after the write; returns JSON-serializable metrics for the manifest.
    """
    manifest = folder.read_json(MANIFEST_FILE) if allow_reuse else None
    reused = manifest is not None and manifest["made_from"] == upstream_version
    if not reused:
        df = build()
        df.write.mode("overwrite").parquet(folder.path)
        manifest = {
            "made_from": upstream_version,
            "stamp": uuid.uuid4().hex,
            "facts": get_metrics(),
            "schema": df.schema.jsonValue(),
        }
        folder.write_json(MANIFEST_FILE, manifest)
    logger.info(
        "%s %s %s",
        "Reused" if reused else "Stored",
        folder.path,
        manifest["facts"] or "",
    )
    reader = folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
    return Stage(
        reader.parquet(folder.path), manifest["facts"], manifest["stamp"], reused
    )
