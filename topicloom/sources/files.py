"""Metadata file I/O and directory listing for any file system that Spark supports."""

from __future__ import annotations

import hashlib
import json
import re
from typing import Any

from pyspark.sql import SparkSession

# Spark creates this marker file in the output folder after a successful write.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A local, HDFS or object store folder identified by URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        return fs.exists(path)

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a UTF-8 file."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_text(
            name, json.dumps(document, ensure_ascii=False, indent=2, allow_nan=False)
        )

    def read_json(self, name: str) -> Any:
        """Parse a JSON file. Return None if it is missing or invalid, e.g. truncated by a crash."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        escaped = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        fs, path = resolve_hadoop_path(self.spark, f"{escaped}/{pattern}")
        matches = (
            status.getPath().toString().split("/")
            for status in fs.globStatus(path) or []
        )
        return ["/".join(parts[-1 - pattern.count("/") :]) for parts in matches]

    def versions(self, marker: str) -> list[int]:
        """Return the versions whose ``version=<n>`` folder has the marker, in ascending order."""
        names = (path.split("/")[0] for path in self.glob(f"version=*/{marker}"))
        return sorted(int(name.removeprefix("version=")) for name in names)

    def mark_finished(self) -> None:
        """Write the success marker if missing, since a cluster can disable Spark's own marker."""
        if not self.contains(SUCCESS_MARKER):
            self.write_text(SUCCESS_MARKER, "")

    def rename(self, name: str, new_name: str) -> None:
        """Publish a completed subfolder with a single rename. The target must not exist."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        target = resolve_hadoop_path(self.spark, f"{self.path}/{new_name}")[1]
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"Could not publish {self.path}/{new_name}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.getContentSummary(path).getLength()

    def signature(self) -> str:
        """Return a checksum of every file's path, size and modification time, recursively."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        entries, pending = [], [fs.getFileStatus(path)]
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending.extend(fs.listStatus(status.getPath()))
            else:
                entries.append(
                    (
                        str(status.getPath()),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()
