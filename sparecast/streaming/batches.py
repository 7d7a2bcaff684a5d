"""Helpers for starting streaming queries and tracking the micro-batches committed to their tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparecast.errors import ConfigurationError
from sparecast.sources.tables import CommitMetadata, StoredTable


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings for a streaming job.

    With an `interval` such as "1 minute", the job keeps running. Without one, it processes the available data and stops.
    Jobs that stream document lines check all earlier headers for changes on startup and every `review_batches` batches.
    """

    checkpoint: str
    interval: str | None = None
    review_batches: int = 60

    def __post_init__(self) -> None:
        if self.review_batches < 1:
            raise ConfigurationError("Headers can be reviewed at most once per batch")

    def is_review_due(self, batch_id: int) -> bool:
        return batch_id % self.review_batches == 0

    def notes(self, batch_id: int) -> CommitMetadata:
        """Return the metadata to commit with a batch's rows."""
        return {"batch": batch_id, "checkpoint": self.checkpoint}

    def require_own(self, table: StoredTable) -> None:
        """Raise if the table's batch IDs belong to a different checkpoint."""
        if (
            table_checkpoint := table.notes().get("checkpoint", self.checkpoint)
        ) != self.checkpoint:
            raise ConfigurationError(
                f"The output belongs to the stream with the checkpoint {table_checkpoint}"
            )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its batch ID."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    return table.notes().get("batch", -1) < batch_id
