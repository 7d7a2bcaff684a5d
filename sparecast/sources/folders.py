"""Directory operations and atomic, versioned writes on any file system that Spark supports."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_MANIFEST = "_manifest.json"
_VERSION_NAME = re.compile(r"v\d{8}")


class Folder:
    """A Hadoop FileSystem wrapper for the file operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self.location.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._file_system.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f"/{name}.pending")
        final_path = self._path.suffix(f"/{name}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, final_path):
            raise OSError(f"Could not create {self.location}/{name}")


@dataclass(frozen=True)
class Version:
    """A committed version directory and its manifest."""

    folder: Folder
    manifest: dict[str, Any]


def next_version(root: Folder) -> Folder:
    """Return the directory for the next version under `root`, without creating it. Assumes a single writer.

    Nothing is overwritten in place, so readers of earlier versions are unaffected.
    """
    version_numbers = [
        int(name[1:]) for name in root.names() if _VERSION_NAME.fullmatch(name)
    ]
    return root / f"v{max(version_numbers, default=0) + 1:08d}"


def commit_version(folder: Folder, manifest: dict[str, Any]) -> Version:
    """Commit a version by writing its manifest. Readers ignore uncommitted versions, including failed writes."""
    folder.write_text(_MANIFEST, json.dumps(manifest))
    return Version(folder, manifest)


def latest_version(root: Folder) -> Version | None:
    """Return the latest committed version under `root`, or None if there is none."""
    for name in reversed(root.names()):
        if _VERSION_NAME.fullmatch(name):
            folder = root / name
            if manifest_json := folder.read_text(_MANIFEST):
                return Version(folder, json.loads(manifest_json))
    return None
