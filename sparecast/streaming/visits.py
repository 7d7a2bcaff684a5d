"""Streaming validation and ingestion of visit forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparecast.jobs.visit_log import VisitLog
from sparecast.streaming.batches import StreamOptions, for_each_batch


def start_visit_log(
    forms: DataFrame, log: VisitLog, options: StreamOptions
) -> StreamingQuery:
    """Append a stream of forms to the log.

    The log deduplicates forms itself, so the stream is stateless. A form is counted once no matter how late
    it is redelivered, even if it was first ingested by a batch load.
    """
    return for_each_batch(forms, lambda batch_df, _: log.append(batch_df), options)
