"""Read a run's input directory of ERP extracts and manually maintained sheets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparecast.frames import run_concurrently
from sparecast.guards import require_table_columns
from sparecast.sources.delimited import read_sheet
from sparecast.sources.folders import Folder
from sparecast.sources.schemas import INPUT_SCHEMAS

PARAMETER_SHEETS = ("brand_params", "lifecycle_params")


@dataclass(frozen=True)
class ErpSource:
    """Input tables stored as `<location>/<name>.parquet`, each a single file or a directory of files.

    A parameter sheet exported from a spreadsheet as `<name>.csv` takes precedence over its Parquet table.
    """

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self._is_delimited(name):
            return read_sheet(
                self.spark, f"{self.location}/{name}.csv", INPUT_SCHEMAS[name]
            )
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, e.g. for a sheet that gains a column every month."""
        return (
            self.table(name)
            if self._is_delimited(name)
            else self.spark.read.parquet(self._path(name))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(self.spark, self._path(name)).exists():
            return reader.parquet(self._path(name))
        # The file stream source accepts a directory or a glob, but not the path of a single file.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def present_tables(self) -> list[str]:
        """List the declared tables present as Parquet in the input directory. No job needs all of them."""
        entry_names = Folder(self.spark, self.location).names()
        return [name for name in INPUT_SCHEMAS if f"{name}.parquet" in entry_names]

    def require(self, *names: str) -> None:
        """Raise if a table is missing a declared column, which the Parquet reader would otherwise fill with nulls."""
        tables = run_concurrently(
            self.spark, [partial(self.as_stored, name) for name in names]
        )
        required_columns = {name: INPUT_SCHEMAS[name].names for name in names}
        require_table_columns(dict(zip(names, tables, strict=True)), required_columns)

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _is_delimited(self, name: str) -> bool:
        return name in PARAMETER_SHEETS and Folder(self.spark, self.location).holds(
            f"{name}.csv"
        )
