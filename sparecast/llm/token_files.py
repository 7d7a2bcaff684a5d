"""Compressed, random-access storage for token ids, as a single stream of all documents ordered by `doc_id`.

`<location>/shards` has one row per shard of consecutive whole documents: their `doc_ids`, their `sizes` in tokens, and
a `grammar` in the binary format of `re_pair.Grammar`. `<location>/index` records each shard's offset in the stream.
Spark writes both as Parquet, so any Spark-supported file system works and task retries do not create duplicates. A
success marker is written last, and the dataset cannot be opened without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from sparecast.errors import ConfigurationError, NotStoredError
from sparecast.llm.arrays import to_list_array, offsets
from sparecast.llm.re_pair import Grammar, compress
from sparecast.llm.storage import (
    PARQUET_OPTIONS,
    materialize_lookup,
    session_setting,
    materialize_table,
)
from sparecast.llm.text_encoder import EncodedTexts, TextEncoder
from sparecast.llm.texts import split_into_blocks, sanitize_text
from sparecast.operators.ranking import rank_globally
from sparecast.sources.folders import Folder

_SHARD_SCHEMA = "doc_ids array<long>, sizes array<long>, n_tokens long, grammar binary"
_INDEX_SCHEMA = "shard long, first long, n_tokens long"
_SUCCESS_MARKER = "_complete"
_MAX_TOKEN_ID = 2**24
_BYTES_PER_LOOKUP = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2**31 - 1
_IDS_PER_PAGE = 1 << 20
_SPANS_PER_TASK = 4096


@dataclass(frozen=True)
class ShardingSettings:
    """Target bytes of text per shard and per task. Each task sorts its text and encodes it with one word cache."""

    shard_bytes: int = 1 << 20
    task_bytes: int = 64 << 20


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the output of `write_token_files` at `location`. Ids are returned as binary, little-endian uint32."""

    spark: SparkSession
    location: str

    def __post_init__(self) -> None:
        if not Folder(self.spark, self.location).holds(_SUCCESS_MARKER):
            raise NotStoredError(f"{self.location} holds no complete token files")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`, including the end id."""
        shards = (
            _read_shards(self.spark, self.location)
            .drop("n_tokens")
            .join(materialize_lookup(self._index()), "shard")
        )
        return shards.mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def contents(self) -> DataFrame:
        """Return the same rows as `documents` without `ids`, which avoids reading any grammar."""
        exploded_docs = _read_shards(self.spark, self.location).selectExpr(
            "shard", "posexplode(arrays_zip(doc_ids, sizes)) AS (place, document)"
        )
        end_offset = F.sum("document.sizes").over(
            Window.partitionBy("shard").orderBy("place")
        )
        return (
            exploded_docs.withColumn("end", end_offset)
            .join(materialize_lookup(self._index()), "shard")
            .selectExpr(
                "document.doc_ids AS doc_id",
                "first + end - document.sizes AS start",
                "document.sizes",
            )
            .withColumnRenamed("sizes", "n_tokens")
        )

    def fetch(self, requested_docs: DataFrame) -> DataFrame:
        """Return the `documents` whose `doc_id` is in `requested_docs`, without decoding the rest of their shards.

        Null and unknown ids are ignored, and requested ids are deduplicated. An id written twice returns two rows.
        """
        matched_docs = materialize_table(
            self.contents().join(requested_docs.select("doc_id"), "doc_id", "left_semi")
        )
        decoded = self.spans(
            matched_docs.selectExpr("start", "start + n_tokens AS stop")
        )
        return matched_docs.join(decoded, "start").select(*matched_docs.columns, "ids")

    def windows(self, length: int) -> DataFrame:
        """Split the stream into training sequences, where `window` n holds `length` `ids` starting at n * length.

        The last window may be shorter. Each shard decodes the windows that start in it and receives from later shards
        only the ids needed to complete its final window, so the decoded stream is never shuffled.
        """
        if not 1 <= length <= _IDS_PER_PAGE:
            raise ConfigurationError(f"A window has from 1 to {_IDS_PER_PAGE} ids")
        window_start_shards = self._index().where(f"pmod(-first, {length}) < n_tokens")
        shard_ends = window_start_shards.selectExpr(
            "shard", "first", "first + n_tokens AS start"
        )
        tails = self.spans(
            shard_ends.selectExpr("start", f"start + pmod(-start, {length}) AS stop")
        )
        shard_tails = materialize_table(
            shard_ends.join(tails, "start", "left").selectExpr(
                "shard", "first", "nvl(ids, X'') AS tail"
            )
        )
        shards = (
            _read_shards(self.spark, self.location)
            .select("shard", "grammar")
            .join(shard_tails, "shard", "left")
        )
        return shards.mapInArrow(
            partial(_decode_windows, length=length), "window long, ids binary"
        )

    def spans(self, requested_spans: DataFrame) -> DataFrame:
        """Return the `ids` in [`start`, `stop`) for each distinct row of `requested_spans`, such as training windows.

        Only the requested ranges are decoded. Spans are clipped to the stream bounds, and dropped if they are then
        empty or if either endpoint is null.
        """

        def explode_pages(start: str, stop: str) -> str:
            return f"explode(sequence({start} div {_IDS_PER_PAGE}, ({stop} - 1) div {_IDS_PER_PAGE})) AS page"

        index = self._index()
        total_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
        span_pages = (
            requested_spans.selectExpr("bigint(start)", "bigint(stop)")
            .where(
                f"start < stop AND start < {total_tokens} AND least(stop, {total_tokens}) > 0"
            )
            .selectExpr(
                "*", explode_pages("greatest(start, 0)", f"least(stop, {total_tokens})")
            )
        )
        shard_spans = (
            span_pages.join(
                materialize_lookup(
                    index.selectExpr("*", explode_pages("first", "first + n_tokens"))
                ),
                "page",
            )
            .where("start < first + n_tokens AND stop > first")
            .select("shard", "first", "start", "stop")
            .distinct()
        )
        task_counts = materialize_lookup(
            shard_spans.groupBy("shard").agg(
                expr(f"ceil(count(*) / {_SPANS_PER_TASK}) AS tasks")
            )
        )
        requests = (
            shard_spans.join(task_counts, "shard")
            .groupBy(
                "shard", "first", expr("pmod(xxhash64(start, stop), tasks) AS task")
            )
            .agg(collect_list(struct("start", "stop")).alias("spans"))
        )
        shard_range = task_counts.agg(F.min("shard"), F.max("shard")).first()
        shards = (
            _read_shards(self.spark, self.location)
            .where(col("shard").between(*shard_range))
            .join(task_counts, "shard")
        )
        salted_shards = shards.selectExpr(
            "shard", "grammar", "explode(sequence(0, tasks - 1)) AS task"
        )
        fragments = salted_shards.join(
            requests.hint("merge"), ["shard", "task"]
        ).mapInArrow(_decode_spans, "start long, stop long, first long, ids binary")
        concat_expr = "aggregate(sort_array(collect_list(struct(first, ids))).ids, X'', (head, tail) -> concat(head, tail))"
        return fragments.groupBy("start", "stop").agg(expr(concat_expr).alias("ids"))

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.location}/index")


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_json: str,
    end_id: int,
    sharding: ShardingSettings = ShardingSettings(),
) -> TokenFiles:
    """Encode each `text` in full, append `end_id`, and write the tokens to a new `location` ordered by `doc_id`.

    Null or empty text is encoded as just the end id. Text longer than the shard size produces an oversized shard. Null
    ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored,
    and empty input produces files with no documents.
    """
    if (
        not 0 <= end_id < _MAX_TOKEN_ID
        or min(sharding.shard_bytes, sharding.task_bytes) < 1
    ):
        raise ConfigurationError(
            f"Cannot write token files with the end id {end_id} and {sharding}"
        )
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    lookup_bytes = max(_BYTES_PER_LOOKUP, sharding.shard_bytes)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        for lookup_batch in (
            block for batch in batches for block in _cut(batch, lookup_bytes)
        ):
            chunks = _cut(lookup_batch, sharding.shard_bytes)
            for chunk, encoded in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                yield _build_shard(chunk["doc_id"], encoded, end_id)
            pa.default_memory_pool().release_unused()

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        1, -(-text_bytes // (parallelism * sharding.task_bytes))
    )
    # Sort before encoding, because Spark evaluates everything upstream of a range shuffle twice.
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.select(
        "doc_id", sanitize_text("text").alias("text")
    ).mapInArrow(encode_shards, _SHARD_SCHEMA)
    shards_with_id = shards.select(monotonically_increasing_id().alias("shard"), "*")
    # Several copies of each Arrow batch are held off-heap, so cap the batch size at the size of one encoder lookup.
    with session_setting(
        spark, _BATCH_BYTES_CONF_KEY, str(min(lookup_bytes, _MAX_BATCH_BYTES))
    ):
        shards_with_id.write.options(**PARQUET_OPTIONS).parquet(
            f"{location}/shards", compression="none"
        )

    totals = rank_globally(
        _read_shards(spark, location).select("shard", "n_tokens"),
        ["shard"],
        running_sum="n_tokens",
    )
    totals.selectExpr(
        "shard", "running_total - n_tokens AS first", "n_tokens"
    ).write.parquet(f"{location}/index")
    Folder(spark, location).write_text(_SUCCESS_MARKER, "")
    return TokenFiles(spark, location)


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(f"shard long, {_SHARD_SCHEMA}").parquet(
        f"{location}/shards"
    )


def _cut(docs: pa.RecordBatch, block_bytes: int) -> list[pa.RecordBatch]:
    return [docs[block] for block in split_into_blocks(docs["text"], block_bytes)]


def _build_shard(
    doc_ids: pa.Array, encoded: EncodedTexts, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(encoded.ids, np.cumsum(encoded.sizes), end_id)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
            "sizes": to_list_array(encoded.sizes + 1, [len(doc_ids)]),
            "n_tokens": [len(ids)],
            "grammar": [compress(ids).to_bytes()],
        }
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            ids = Grammar.from_bytes(shard["grammar"].as_buffer()).decode()
            sizes = shard["sizes"].values
            doc_offsets = offsets(sizes.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["first"].as_py() + doc_offsets[:-1],
                    "n_tokens": sizes,
                    "ids": _to_binary_array(ids, doc_offsets),
                }
            )


def _decode_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Decode the windows that start in each shard. Shards with a null `first` have none and are skipped."""
    for batch in batches:
        for shard in batch.drop_null().to_struct_array():
            token_ids = Grammar.from_bytes(shard["grammar"].as_buffer()).decode()
            shard_offset = shard["first"].as_py()
            ids = np.append(
                token_ids[-shard_offset % length :],
                np.frombuffer(shard["tail"].as_py(), token_ids.dtype),
            )
            starts = np.arange(0, len(ids), length)
            window_indices = -(-shard_offset // length) + np.arange(len(starts))
            yield pa.record_batch(
                {
                    "window": window_indices,
                    "ids": _to_binary_array(ids, np.append(starts, len(ids))),
                }
            )


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the slices of `ids` between consecutive bounds as a zero-copy binary array."""
    buffers = [
        None,
        pa.array(bounds * ids.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_struct_array():
            grammar = Grammar.from_bytes(request["grammar"].as_buffer())
            shard_offset = request["first"].as_py()
            rows, buffered_tokens = [], 0
            for span in request["spans"].as_py():
                if buffered_tokens > _IDS_PER_PAGE:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_tokens = [], 0
                ids = grammar.extract(
                    span["start"] - shard_offset, span["stop"] - shard_offset
                )
                rows.append(span | {"first": shard_offset, "ids": ids.tobytes()})
                buffered_tokens += len(ids)
            yield pa.RecordBatch.from_pylist(rows)
