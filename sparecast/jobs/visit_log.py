"""The append-only log of customer visits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparecast.frames import run_concurrently
from sparecast.operators.visits import get_accepted_visits, get_rejected_visits
from sparecast.scratch import materialize
from sparecast.sources.tables import StoredTable


@dataclass(frozen=True)
class VisitLog:
    """Tables of accepted visit forms and of rejected forms with their rejection reason."""

    spark: SparkSession
    location: str

    @property
    def accepted(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/accepted")

    @property
    def rejected(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/rejected")

    def append(self, forms: DataFrame) -> None:
        """Append new forms, deduplicating on `form_id` so that loads are idempotent and can safely overlap."""
        forms = materialize(forms.dropDuplicates(["form_id"]))
        min_id, max_id = forms.agg(F.min("form_id"), F.max("form_id")).first()

        def append_new(table: StoredTable, df: DataFrame) -> None:
            if table.exists():
                # Ids mostly increase over time, so Parquet predicate pushdown skips nearly all of a large log.
                df = df.join(
                    table.read().where(col("form_id").between(min_id, max_id)),
                    "form_id",
                    "left_anti",
                )
            table.append(df)

        run_concurrently(
            self.spark,
            [
                partial(append_new, self.accepted, get_accepted_visits(forms)),
                partial(append_new, self.rejected, get_rejected_visits(forms)),
            ],
        )
