"""Versioned Parquet tables that are loaded incrementally and stay readable when a load fails."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sparecast.errors import NotStoredError, SchemaError
from sparecast.frames import collect_bounded
from sparecast.functions.sql import quoted
from sparecast.guards import require_unique
from sparecast.sources.folders import (
    Folder,
    Version,
    commit_version,
    latest_version,
    next_version,
)

CommitMetadata = dict[str, Any]

_MAX_FRAGMENTS = 200
_LEAST_KEY_PARTS, _MOST_PARTS = 16, 16_384
_ROWS_PER_KEY_PART = 500_000


class _PartitionSpec(NamedTuple):
    """A partition column `name` and the SQL `expression` that assigns rows to `<name>=<value>` directories."""

    name: str
    expression: str


class StoredTable:
    """A table that writes each change to a new version directory and then commits it atomically.

    A commit lists the table's data directories and stores the writer's metadata (`notes`), such as load progress.
    With `month_column`, the table is partitioned by month; without it, upserts partition the table by a hash of
    their key. A load rewrites only the affected partitions. Superseded directories are retained for readers that
    still use them.
    """

    def __init__(
        self, spark: SparkSession, location: str, month_column: str | None = None
    ) -> None:
        self._root = Folder(spark, location)
        self._by_month = None
        if month_column:
            self._by_month = _PartitionSpec(
                "period",
                f"coalesce(date_format({quoted(month_column)}, 'yyyy-MM'), 'none')",
            )

    def exists(self) -> bool:
        return latest_version(self._root) is not None

    def notes(self) -> CommitMetadata:
        version = latest_version(self._root)
        return version.manifest["notes"] if version else {}

    def read(self) -> DataFrame:
        version = latest_version(self._root)
        if version is None:
            raise NotStoredError(f"Nothing has been stored in {self._root.location}")
        return self._read(version, version.manifest["folders"])

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        self._commit(rows, [], notes, self._layout())

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows without rewriting existing data."""
        version = latest_version(self._root)
        if version:
            _require_same_columns(
                StructType.fromJson(version.manifest["schema"]), rows.schema
            )
        self._commit(
            rows, version.manifest["folders"] if version else [], notes, self._layout()
        )

    def annotate(self, notes: CommitMetadata) -> None:
        """Merge `notes` into the commit metadata of an existing table without changing its data."""
        version = latest_version(self._root)
        if version and not notes.items() <= version.manifest["notes"].items():
            commit_version(
                next_version(self._root),
                version.manifest | {"notes": version.manifest["notes"] | notes},
            )

    def is_fragmented(self) -> bool:
        """Return whether appends have created enough fragments that the table should be compacted."""
        version = latest_version(self._root)
        fragment_counts = (
            Counter(folder.partition("/")[2] for folder in version.manifest["folders"])
            if version
            else {}
        )
        return max(fragment_counts.values(), default=0) > _MAX_FRAGMENTS

    def compact(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint(
            "rebalance"
        ),
    ) -> None:
        """Rewrite the table as `transform(rows)`, by default rebalancing it into a few evenly sized files.

        Log tables need this because every append adds a directory.
        """
        self.replace(transform(self.read()), self.notes())

    def upsert(
        self, load: DataFrame, key: Sequence[str], allow_new_columns: bool = False
    ) -> None:
        """Insert new keys and overwrite every column of matching keys, including with nulls. No rows are deleted.

        The entire load is rejected if it has duplicate or null keys, or a schema mismatch. `load` is
        evaluated several times, so it should be stored or materialized.

        The number of hash partitions doubles as the table grows, which costs one full rewrite each time. Otherwise, a
        small load rewrites only a few partitions of bounded size, regardless of table size.
        """
        require_unique(load, key, "the load")
        target_df = self.read() if self.exists() else load
        _require_same_columns(target_df.schema, load.schema, allow_new_columns)

        def apply_upsert(affected_df: DataFrame) -> DataFrame:
            return load.unionByName(
                affected_df.join(load, list(key), "left_anti"), allowMissingColumns=True
            )

        layout = self._by_month or _build_hash_partition_spec(
            key, max(target_df.count(), load.count())
        )
        self._merge(load, apply_upsert, self.notes(), layout)

    def merge(
        self,
        load: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions affected by `load` with the result of applying `merge_fn` to their existing rows.

        If the table does not exist, it is created from `load`.
        """
        self._merge(load, merge_fn, notes, self._layout())

    def _merge(
        self,
        load: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None,
        layout: _PartitionSpec | None,
    ) -> None:
        version = latest_version(self._root)
        if version is None:
            self._commit(load, [], notes, layout)
            return
        folders, retained_folders = version.manifest["folders"], set()
        if layout and layout == _get_partition_spec(version):
            partition_values = collect_bounded(
                load.selectExpr(layout.expression).distinct(), _MOST_PARTS, "folders"
            )
            affected_partitions = {
                f"{layout.name}={value}" for (value,) in partition_values
            }
            retained_folders = {
                folder
                for folder in folders
                if folder.partition("/")[2] not in affected_partitions
            }
        affected_df = self._read(
            version, [folder for folder in folders if folder not in retained_folders]
        )
        self._commit(merge_fn(affected_df), sorted(retained_folders), notes, layout)

    def _layout(self) -> _PartitionSpec | None:
        return self._by_month or _get_partition_spec(latest_version(self._root))

    def _read(self, version: Version, folders: Iterable[str]) -> DataFrame:
        reader = self._root.spark.read.schema(
            StructType.fromJson(version.manifest["schema"])
        )
        return reader.parquet(
            *[f"{self._root.location}/{folder}" for folder in folders]
        )

    def _commit(
        self,
        rows: DataFrame,
        retained_folders: list[str],
        notes: CommitMetadata | None,
        layout: _PartitionSpec | None,
    ) -> None:
        target = next_version(self._root)
        if layout is None:
            rows.write.parquet(target.location)
            new_folders = [target.name]
        else:
            # Rebalance to write few files per partition while still splitting partitions too large for one task.
            rebalanced_df = rows.withColumn(layout.name, expr(layout.expression)).hint(
                "rebalance", layout.name
            )
            rebalanced_df.write.partitionBy(layout.name).parquet(target.location)
            new_folders = [
                f"{target.name}/{name}"
                for name in target.names()
                if name.startswith(f"{layout.name}=")
            ]
        manifest = {
            "schema": rows.schema.jsonValue(),
            "layout": layout,
            "folders": retained_folders + new_folders,
        }
        commit_version(target, manifest | {"notes": notes or {}})


def _get_partition_spec(version: Version | None) -> _PartitionSpec | None:
    return (
        _PartitionSpec(*version.manifest["layout"])
        if version and version.manifest.get("layout")
        else None
    )


def _build_hash_partition_spec(key: Sequence[str], rows: int) -> _PartitionSpec:
    num_partitions = min(
        max(_LEAST_KEY_PARTS, 1 << (rows // _ROWS_PER_KEY_PART).bit_length()),
        _MOST_PARTS,
    )
    return _PartitionSpec(
        "key_hash", f"pmod(xxhash64({', '.join(map(quoted, key))}), {num_partitions})"
    )


def _require_same_columns(
    table: StructType, load: StructType, allow_new_columns: bool = False
) -> None:
    table_columns, load_columns = (
        {f"{f.name} {f.dataType.simpleString()}" for f in schema}
        for schema in (table, load)
    )
    if table_columns - load_columns or (
        load_columns - table_columns and not allow_new_columns
    ):
        raise SchemaError(
            f"The load does not have the table's columns: it lacks {sorted(table_columns - load_columns)} "
            f"and adds {sorted(load_columns - table_columns)}"
        )
