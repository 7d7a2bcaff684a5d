"""Streaming lead times: match receipt lines to order lines and update the deliveries as headers change.

The order line that a receipt line references never changes, so lines are matched once, independently of their headers.
A matched pair counts as a delivery while both of its documents are active. When pairs are added or headers revised,
lead times are computed for the affected pairs only, against both the current and the previous headers, and the
difference is appended as signed rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sparecast.frames import broadcast_if_small, run_concurrently, union_all
from sparecast.operators import purchasing
from sparecast.operators.ledger import (
    GOODS_RECEIPT,
    PURCHASE_ORDER,
    get_id_ranges,
    filter_posted_documents,
    filter_by_id_ranges,
)
from sparecast.operators.purchasing import ORDER_LINE_KEY
from sparecast.periods import Calendar
from sparecast.plans import Planning
from sparecast.scratch import materialize
from sparecast.sources.erp import ErpSource
from sparecast.sources.tables import CommitMetadata, StoredTable
from sparecast.streaming.batches import StreamOptions, for_each_batch, is_new_batch
from sparecast.streaming.headers import (
    DOCUMENT_KEY,
    append_to_log,
    log_headers,
    get_offsets,
    merge_id_ranges,
)

# The document id column in the pairs table for each document type.
_ID_COLUMNS = {PURCHASE_ORDER: "order_id", GOODS_RECEIPT: "receipt_id"}
_DOC_TYPES = tuple(_ID_COLUMNS)


class DeliveryLog:
    """The state and output tables of a lead-time stream.

    `orders` holds all order lines ingested so far, `waiting` the receipt lines whose order line has not arrived, and
    `pairs` the matched receipt lines. `headers` and `deliveries` are changelogs with a `weight` of 1 (insertion) or
    -1 (retraction).
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.orders = StoredTable(spark, f"{location}/orders")
        self.waiting = StoredTable(spark, f"{location}/waiting")
        self.pairs = StoredTable(spark, f"{location}/pairs")
        self.headers = StoredTable(spark, f"{location}/headers")
        self.deliveries = StoredTable(spark, f"{location}/deliveries")

    def read(self, calendar: Calendar) -> DataFrame:
        """Return the active deliveries in the 24 months before the calendar's run date."""
        return _sum_weights(
            self.deliveries.read().where(col("receipt_date").between(*calendar.window))
        ).drop("weight")


def start_lead_times(
    lines: DataFrame, planning: Planning, log: DeliveryLog, options: StreamOptions
) -> StreamingQuery:
    """Start a query that appends each delivery once, regardless of the arrival order or delay of its two lines.

    Because the delay is unbounded, a stream-stream join would keep every line in state indefinitely and send all
    receipts of one order line to a single task. Instead, order lines are stored in a table, and each batch reads only
    the id ranges that can produce a new match: those of its own orders and those that its receipts reference.

    An order line that is cancelled or has no item is stored as a tombstone, which clears its receipts without a lead
    time. A receipt is therefore pending only until its order line arrives, and the pending receipts are rewritten
    only when one of them is resolved.

    A delivery is retracted if its order or receipt is cancelled or deleted, recomputed if a date changes, and added if
    a header arrives after its lines. `options` sets how often all headers are checked for such changes.
    """
    options.require_own(log.orders)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each table records its last batch id and `waiting` commits last, so a replay redoes only the missing writes.
        if is_new_batch(log.waiting, batch_id):
            _match_receipts_to_orders(batch_df, batch_id, planning.erp, log, options)
        _append_delivery_changes(log)

    if log.pairs.exists():
        log_headers(
            log.headers, _get_active_documents(planning.erp), log.orders.notes()["ids"]
        )
        _append_delivery_changes(log)
    return for_each_batch(lines, process_batch, options)


def _get_active_documents(erp: ErpSource) -> DataFrame:
    """Return the active orders and receipts, each with the `day` on which a lead time starts or ends."""
    day_expr = f"if(doc_type = '{PURCHASE_ORDER}', created_date, doc_date) AS day"
    return filter_posted_documents(erp.table("erp_documents"), _DOC_TYPES).selectExpr(
        *DOCUMENT_KEY, day_expr
    )


def _match_receipts_to_orders(
    batch_df: DataFrame,
    batch_id: int,
    erp: ErpSource,
    log: DeliveryLog,
    options: StreamOptions,
) -> None:
    active_docs = _get_active_documents(erp)
    id_ranges = get_id_ranges(batch_df, _DOC_TYPES)
    metadata = options.notes(batch_id)
    all_id_ranges = merge_id_ranges(log.orders.notes().get("ids", {}), id_ranges)
    steps = [
        partial(
            log_headers,
            log.headers,
            active_docs,
            all_id_ranges if options.is_review_due(batch_id) else id_ranges,
        )
    ]
    if is_new_batch(log.orders, batch_id):
        orders = batch_df.where(col("doc_type") == PURCHASE_ORDER).selectExpr(
            "doc_id AS order_id", "line_no AS order_line_no", "item_id"
        )
        steps.append(
            partial(
                append_to_log,
                log.orders,
                orders,
                metadata | {"ids": all_id_ranges},
                ORDER_LINE_KEY,
            )
        )
    run_concurrently(erp.spark, steps)

    referenced_range = (
        purchasing.filter_order_linked_lines(batch_df)
        .agg(F.min("base_doc_id"), F.max("base_doc_id"))
        .first()
    )
    order_id = col("order_id")
    orders = log.orders.read().where(
        order_id.between(*referenced_range)
        | order_id.between(*id_ranges.get(PURCHASE_ORDER, referenced_range))
    )
    receipts = _get_receipt_lines(batch_df, filter_by_id_ranges(active_docs, id_ranges))
    pending_receipts = receipts.withColumn("has_waited", lit(False))
    if log.waiting.exists():
        pending_receipts = pending_receipts.unionByName(
            log.waiting.read().withColumn("has_waited", lit(True))
        )
    joined = materialize(
        pending_receipts.join(
            orders.withColumn("met", lit(True)), ORDER_LINE_KEY, "left"
        )
    )
    if is_new_batch(log.pairs, batch_id):
        pairs = joined.where("item_id IS NOT NULL").selectExpr(
            "receipt_id", "line_no", "order_id", "item_id", f"{batch_id}L AS batch"
        )
        append_to_log(log.pairs, pairs, metadata, ["receipt_id", "line_no"])
    _store_unmatched_receipts(log.waiting, joined, receipts.columns, metadata)


def _get_receipt_lines(batch_df: DataFrame, active_docs: DataFrame) -> DataFrame:
    """Return the receipt lines that reference an order line.

    `receipt_date` only indicates how long a line has been pending, and may be null.
    """
    is_receipt = col("doc_type") == GOODS_RECEIPT
    return (
        purchasing.filter_order_linked_lines(batch_df.where(is_receipt))
        .join(active_docs.where(is_receipt).drop("doc_type"), "doc_id", "left")
        .selectExpr(
            "base_doc_id AS order_id",
            "base_line_no AS order_line_no",
            "doc_id AS receipt_id",
            "line_no",
            "day AS receipt_date",
        )
    )


def _store_unmatched_receipts(
    pending_table: StoredTable,
    joined: DataFrame,
    columns: list[str],
    metadata: CommitMetadata,
) -> None:
    """Store the receipts that matched neither an order line nor a tombstone, avoiding a full rewrite if possible."""
    unmatched = joined.where("met IS NULL")
    resolved_count, new_unmatched_count = joined.selectExpr(
        "count_if(has_waited AND met IS NOT NULL)",
        "count_if(NOT has_waited AND met IS NULL)",
    ).first()
    if resolved_count or not pending_table.exists() or pending_table.is_fragmented():
        pending_table.replace(unmatched.select(columns), metadata)
    elif new_unmatched_count:
        pending_table.append(
            unmatched.where("NOT has_waited").select(columns), metadata
        )
    else:
        pending_table.annotate(metadata)


def _append_delivery_changes(log: DeliveryLog) -> None:
    """Append the delivery changes between the last committed offsets and the latest offsets of the logs."""
    start_offsets = get_offsets(log.deliveries.notes())
    end_offsets = get_offsets(log.pairs.notes() | log.headers.notes())
    if start_offsets == end_offsets:
        return
    pairs = log.pairs.read()
    headers = log.headers.read()
    if log.deliveries.exists():
        pairs = materialize(_get_affected_pairs(pairs, headers, start_offsets))
        id_bounds = pairs.agg(
            *(
                array(F.min(id_column), F.max(id_column))
                for id_column in _ID_COLUMNS.values()
            )
        ).first()
        headers = filter_by_id_ranges(
            headers, dict(zip(_DOC_TYPES, id_bounds, strict=True))
        )
        previous = _compute_lead_times(
            pairs.where(f"batch <= {start_offsets['batch']}"),
            headers.where(f"revision <= {start_offsets['revision']}"),
        )
        changes = _sum_weights(
            _compute_lead_times(pairs, headers).unionByName(
                previous.withColumn("weight", -col("weight"))
            )
        )
    else:
        changes = _compute_lead_times(pairs, headers)
    log.deliveries.append(changes, end_offsets)
    if log.deliveries.is_fragmented():
        log.deliveries.compact(_sum_weights)


def _get_affected_pairs(
    pairs: DataFrame, headers: DataFrame, start_offsets: CommitMetadata
) -> DataFrame:
    """Return the distinct pairs that were added, or had a header revised, after `start_offsets`."""
    existing_pairs = pairs.where(f"batch <= {start_offsets['batch']}")
    revised_headers = headers.where(f"revision > {start_offsets['revision']}")
    parts = [pairs.where(f"batch > {start_offsets['batch']}")]
    for doc_type, id_range in get_id_ranges(revised_headers, _DOC_TYPES).items():
        id_column = _ID_COLUMNS[doc_type]
        revised_ids = broadcast_if_small(
            revised_headers.where(col("doc_type") == doc_type).selectExpr(
                f"doc_id AS {id_column}"
            )
        )
        parts.append(
            existing_pairs.where(col(id_column).between(*id_range)).join(
                revised_ids, id_column, "left_semi"
            )
        )
    return union_all(parts).distinct()


def _compute_lead_times(pairs: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute lead times for every logged version of each pair's headers. Weights of superseded versions cancel out."""
    for doc_type, date_column in [
        (GOODS_RECEIPT, "receipt_date"),
        (PURCHASE_ORDER, "ordered_on"),
    ]:
        id_column = _ID_COLUMNS[doc_type]
        versions = headers.where(col("doc_type") == doc_type)
        pairs = pairs.join(
            versions.selectExpr(
                f"doc_id AS {id_column}",
                f"day AS {date_column}",
                f"weight AS {id_column}_weight",
            ),
            id_column,
        )
    return purchasing.compute_lead_times(
        pairs.withColumn("weight", expr("bigint(receipt_id_weight * order_id_weight)")),
        "weight",
    )


def _sum_weights(changelog: DataFrame) -> DataFrame:
    return (
        changelog.groupBy(changelog.drop("weight").columns)
        .agg(F.sum("weight").alias("weight"))
        .where("weight <> 0")
    )
