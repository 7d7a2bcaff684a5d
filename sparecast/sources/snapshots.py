"""Snapshots of each planning stage's output, stored by run date for downstream stages to load."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparecast.errors import NotStoredError
from sparecast.frames import run_concurrently
from sparecast.guards import require_columns
from sparecast.sources.delimited import write_delimited
from sparecast.sources.folders import (
    Folder,
    commit_version,
    latest_version,
    next_version,
)

logger = logging.getLogger(__name__)

_DATE_PREFIX = "run_date="


@dataclass(frozen=True)
class Export:
    """A user-facing output, written as sorted CSV instead of Parquet."""

    rows: DataFrame
    order_by: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """The named tables that one stage wrote for one run date, with their lineage in `basis`."""

    folder: Folder
    schemas: dict[str, dict]
    basis: str

    def location(self, name: str) -> str:
        return f"{self.folder.location}/{name}"

    def table(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        """Read a table from the snapshot, raising if the table or a `required` column is missing."""
        if name not in self.schemas:
            raise NotStoredError(
                f"{self.folder.location} has no table '{name}', only {sorted(self.schemas)}"
            )
        df = self.folder.spark.read.schema(
            StructType.fromJson(self.schemas[name])
        ).parquet(self.location(name))
        require_columns(df, required, name)
        return df


class PendingSnapshot(Snapshot):
    """A snapshot that is being written. It is not visible to other readers until `commit`."""

    def write(self, **outputs: DataFrame | Export) -> None:
        """Write independent outputs concurrently."""
        run_concurrently(
            self.folder.spark,
            [partial(self._write_one, *output) for output in outputs.items()],
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream queries do not recompute it."""
        self._write_one(name, df)
        return self.table(name)

    def commit(self) -> Snapshot:
        commit_version(self.folder, {"schemas": self.schemas, "basis": self.basis})
        logger.info("Stored %s", self.folder.location)
        return Snapshot(self.folder, self.schemas, self.basis)

    def _write_one(self, name: str, output: DataFrame | Export) -> None:
        if isinstance(output, Export):
            write_delimited(output.rows, self.location(name), output.order_by)
        else:
            output.write.parquet(self.location(name))
            self.schemas[name] = output.schema.jsonValue()


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots in `<location>/<stage>/run_date=<date>/`. Saving a run date again supersedes only that date.

    `basis` is lineage metadata, saved with every snapshot to record what it was built from.
    """

    spark: SparkSession
    location: str
    basis: str = ""

    def begin(self, stage: str, run_date: date) -> PendingSnapshot:
        return PendingSnapshot(
            next_version(self._folder(stage, run_date)), {}, self.basis
        )

    def save(
        self, stage: str, run_date: date, **outputs: DataFrame | Export
    ) -> Snapshot:
        """Write and commit a snapshot in a single call."""
        pending_snapshot = self.begin(stage, run_date)
        pending_snapshot.write(**outputs)
        return pending_snapshot.commit()

    def is_finished(self, stage: str, run_date: date) -> bool:
        return latest_version(self._folder(stage, run_date)) is not None

    def load(self, stage: str, run_date: date) -> Snapshot:
        """Load the latest committed snapshot for a run date, without scanning other dates."""
        version = latest_version(self._folder(stage, run_date))
        if version is None:
            raise NotStoredError(
                f"Stage '{stage}' has no finished output for {run_date} in {self.location}"
            )
        return Snapshot(version.folder, **version.manifest)

    def run_dates(self, stage: str) -> list[date]:
        """List the run dates for which a stage has finished, oldest first."""
        names = Folder(self.spark, f"{self.location}/{stage}").names()
        dates = [
            date.fromisoformat(name.removeprefix(_DATE_PREFIX))
            for name in names
            if name.startswith(_DATE_PREFIX)
        ]
        return [run_date for run_date in dates if self.is_finished(stage, run_date)]

    def _folder(self, stage: str, run_date: date) -> Folder:
        return Folder(
            self.spark, f"{self.location}/{stage}/{_DATE_PREFIX}{run_date.isoformat()}"
        )
