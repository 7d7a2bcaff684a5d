"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m 16-bit segments, each with its own hash table. Two codes within Hamming distance m * r + j differ
by at most r bits in one of the first j + 1 segments, or by fewer than r bits in another. Probing the tables in turn at
increasing radii therefore extends the covered distance by one bit per step, and a query terminates once its
kth-nearest distance is covered.

All queries share one index. Each table is partitioned into cells by the leading bits of its values, and oversized cells
are split into multiple shards. Each pass routes the active queries to the cells within their radius and merges the
results. The kth-nearest distance across all shards then bounds the next pass or terminates the query. Each row is
stored once per segment regardless of the number of queries, and a task holds one shard in memory while streaming its
queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    get,
    isnull,
    length,
    lit,
    lpad,
    nanvl,
    sequence,
    transform,
    unhex,
    when,
)

from sparecast.errors import ConfigurationError
from sparecast.llm.segment_table import SEGMENT_BITS, SegmentTable, flips
from sparecast.llm.storage import materialize_lookup, materialize_table
from sparecast.operators.ranking import top_n_per_group

# Radii probed in each pass. Small radii share a pass because they are cheap, large ones because few queries reach them.
_RADII_BY_PASS = [
    range(*bounds) for bounds in pairwise([0, 3, 4, 5, 7, SEGMENT_BITS + 1])
]
_CELL_KEY = ["segment", "cell"]
_SHARD_KEY = [*_CELL_KEY, "lane"]


def sign_code(vector: Column) -> Column:
    """Encode each component as one bit: 1 if positive, else 0 (including null and NaN). Null or empty vectors give null."""

    def encode_hex_byte(start: Column) -> Column:
        bits = (
            when(nanvl(get(vector, start + bit), lit(0)) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    starts = sequence(lit(0), F.size(vector) - 1, lit(8))
    return when(
        F.size(vector) > 0, unhex(array_join(transform(starts, encode_hex_byte), ""))
    )


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 1 << 17
) -> DataFrame:
    """Return the `k` nearest neighbours of each query as (query_id, rank, id, distance).

    Ranks start at 1, and ties are broken by the smaller id. Both inputs need a long `id` and a binary `code`; other
    columns are ignored. A query that is also in the corpus matches itself. Rows with a null id or code are dropped,
    duplicate ids keep their smallest code, and shorter codes are zero-padded. Codes are never truncated. If the corpus
    has fewer than `k` rows, all are returned. The result is empty if either input is empty.
    """
    if min(k, shard_rows) < 1:
        raise ConfigurationError("k and the size of shards must be at least 1")
    corpus = _clean_codes(corpus)
    queries = _clean_codes(queries)
    max_code_bytes = corpus.union(queries).agg(F.max(length("code"))).first()[0]
    num_segments = math.ceil((max_code_bytes or 1) / 2)
    padded_code = expr(f"rpad(code, {2 * num_segments}, X'00')")
    corpus = corpus.withColumn("code", padded_code)
    queries = queries.withColumn("code", padded_code)

    # Ties are broken by id, so only the k smallest ids per code can appear in any result.
    index = _MultiIndex.of(
        top_n_per_group(corpus, ["code"], ["id"], k).drop("place"),
        num_segments,
        shard_rows,
    )
    neighbours = index.search(queries.select("code").distinct(), k)
    matches = queries.withColumnRenamed("id", "query_id").join(neighbours, "code")
    return matches.selectExpr("query_id", "place AS rank", "id", "distance")


def _clean_codes(codes: DataFrame) -> DataFrame:
    valid_codes = codes.where("id IS NOT NULL AND code IS NOT NULL").selectExpr(
        "bigint(id) AS id", "code"
    )
    return materialize_table(valid_codes.groupBy("id").agg(F.min("code").alias("code")))


@dataclass(frozen=True)
class _MultiIndex:
    """Sharded index. `shards` holds each shard's `ids` and `codes`; `cells` holds each cell's shard count (`lanes`)."""

    shards: DataFrame
    cells: DataFrame
    size: int
    segments: int
    cell_bits: int

    @classmethod
    def of(cls, corpus: DataFrame, num_segments: int, shard_rows: int) -> _MultiIndex:
        corpus = materialize_table(corpus)
        num_rows = corpus.count()
        cell_bits = min((num_rows // shard_rows).bit_length(), SEGMENT_BITS)
        entries = _assign_cells(corpus, num_segments, cell_bits)
        cells = materialize_lookup(
            entries.groupBy(_CELL_KEY).agg(
                expr(f"ceil(count(*) / {shard_rows}) AS lanes")
            )
        )
        shards = (
            entries.join(cells, _CELL_KEY)
            .groupBy(*_CELL_KEY, expr("pmod(xxhash64(id), lanes) AS lane"))
            .agg(expr("collect_list(struct(id, code)) AS members"))
            .selectExpr(*_SHARD_KEY, "members.id AS ids", "members.code AS codes")
        )
        return cls(materialize_table(shards), cells, num_rows, num_segments, cell_bits)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the `id`, `distance` and rank (`place`) of the `k` nearest neighbours of each distinct query code."""
        active_queries = queries.withColumn("bound", lit(None).cast("int"))
        top_k = None
        for radii in _RADII_BY_PASS:
            matches = self._probe(
                active_queries.fillna({"bound": self.segments * SEGMENT_BITS}), radii, k
            )
            candidates = (
                matches if top_k is None else matches.unionByName(top_k.drop("place"))
            )
            top_k = materialize_table(
                top_n_per_group(candidates, ["code"], ["distance", "id"], k)
            )
            bounds = top_k.where(col("place") == min(k, self.size)).selectExpr(
                "code", "distance AS bound"
            )
            covered_distance = radii.stop * self.segments - 1
            active_queries = materialize_table(
                queries.join(bounds, "code", "left").where(
                    f"bound IS NULL OR bound > {covered_distance}"
                )
            )
            if not self.size or active_queries.isEmpty():
                break
        return top_k

    def _probe(self, active_queries: DataFrame, radii: range, k: int) -> DataFrame:
        """Search the shards within each query's radius, sorting partitions so each shard directly precedes its queries."""
        num_segments = self.segments
        cell_bits = self.cell_bits
        masks = ",".join(
            str(mask)
            for radius in range(radii.stop)
            for mask in flips(cell_bits, radius)
        )
        routed_queries = (
            _assign_cells(active_queries, num_segments, cell_bits)
            .selectExpr(
                "*", f"explode(CAST(split('{masks}', ',') AS array<int>)) AS mask"
            )
            .where(
                f"greatest(bit_count(mask), {radii.start}) * {num_segments} + segment <= bound"
            )
            .withColumn("cell", expr("cell ^ mask"))
            .join(self.cells, _CELL_KEY)
            .selectExpr(
                *_CELL_KEY, "explode(sequence(0L, lanes - 1)) AS lane", "code", "bound"
            )
        )
        num_partitions = max(
            self.shards.count(),
            active_queries.sparkSession.sparkContext.defaultParallelism,
        )
        shards_and_queries = self.shards.unionByName(
            routed_queries, allowMissingColumns=True
        ).repartition(num_partitions, *_SHARD_KEY)
        return shards_and_queries.sortWithinPartitions(
            *_SHARD_KEY, isnull("ids")
        ).mapInArrow(
            lambda batches: _search_shards(batches, num_segments, cell_bits, radii, k),
            "code binary, id long, distance int",
        )


def _assign_cells(codes: DataFrame, num_segments: int, cell_bits: int) -> DataFrame:
    segment_value_sql = "int(conv(hex(substring(code, 2 * segment + 1, 2)), 16, 10))"
    per_segment = codes.selectExpr(
        "*", f"explode(sequence(0, {num_segments - 1})) AS segment"
    )
    return per_segment.withColumn(
        "cell", expr(f"shiftright({segment_value_sql}, {SEGMENT_BITS - cell_bits})")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    num_segments: int,
    cell_bits: int,
    radii: range,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_shard = batch["ids"].is_valid().to_numpy(zero_copy_only=False)
        shard_positions = np.flatnonzero(is_shard)
        for start, stop in pairwise(
            np.unique(
                [0, *shard_positions, *(shard_positions + 1), len(batch)]
            ).tolist()
        ):
            batch_slice = batch[start:stop]
            if is_shard[start]:
                ids = batch_slice["ids"].flatten().to_numpy()
                codes = _to_segment_matrix(batch_slice["codes"].flatten(), num_segments)
                table = SegmentTable(
                    batch_slice["segment"][0].as_py(), cell_bits, ids, codes
                )
                continue
            queries = _to_segment_matrix(batch_slice["code"], num_segments)
            bounds = batch_slice["bound"].to_numpy()
            for query_indices, ids, distances in table.search(
                queries, bounds, radii, k
            ):
                yield pa.record_batch(
                    {
                        "code": batch_slice["code"].take(query_indices),
                        "id": ids,
                        "distance": distances,
                    }
                )


def _to_segment_matrix(codes: pa.Array, num_segments: int) -> np.ndarray:
    values = np.frombuffer(b"".join(codes.to_numpy(zero_copy_only=False)), ">u2")
    return np.ascontiguousarray(values.reshape(-1, num_segments).T, np.uint16)
