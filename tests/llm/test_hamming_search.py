import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from sparecast.frames import create_local_df
from sparecast.llm import queries
from sparecast.llm.hamming_search import find_nearest_codes, sign_code
from sparecast.llm.segment_table import SegmentTable
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import read_rows


def codes(spark, rows):
    return create_local_df(spark, rows, "id long, code binary")


def brute_force_search(codes_by_id, query_ids, k):
    int_codes = {
        row_id: int.from_bytes(code, "little") for row_id, code in codes_by_id.items()
    }
    return [
        (query_id, rank, row_id, distance)
        for query_id in sorted(query_ids)
        for rank, (distance, row_id) in enumerate(
            sorted(
                ((int_codes[query_id] ^ int_code).bit_count(), row_id)
                for row_id, int_code in int_codes.items()
            )[:k],
            1,
        )
    ]


def test_nearest_embeddings_match_brute_force(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(corpus_dir, "embeddings")
        if row["embedding"]
    }
    codes_by_id = {
        vec_id: np.packbits(np.array(vector) > 0).tobytes()
        for vec_id, vector in vectors.items()
    }
    expected = brute_force_search(
        codes_by_id, [vec_id for vec_id in codes_by_id if vec_id % 20 == 0], 10
    )
    assert (
        collect_sorted_tuples(queries.nearest_embeddings(spark, corpus_dir)) == expected
    )


@pytest.mark.parametrize("width", [1, 5, 16])
def test_sharded_search_handles_ties_and_skewed_codes(spark, width):
    rng = random.Random(width)
    codes_by_id = {
        row_id: b"\7" * width if row_id % 3 == 0 else rng.randbytes(width)
        for row_id in range(-50, 400)
    }
    codes_df = codes(spark, codes_by_id.items())
    neighbors = find_nearest_codes(
        codes_df, codes_df.where("id % 10 = 0"), k=7, shard_rows=150
    )
    assert collect_sorted_tuples(neighbors) == brute_force_search(
        codes_by_id, range(-50, 400, 10), 7
    )


def test_skewed_segment_is_split_and_queries_with_close_neighbors_take_one_pass(
    spark, written_plans
):
    codes_by_id = {row_id: b"\7\7" + row_id.to_bytes(2) for row_id in range(600)}
    codes_df = codes(spark, codes_by_id.items())
    neighbors = find_nearest_codes(
        codes_df, codes_df.where("id % 20 = 0"), k=5, shard_rows=50
    )
    assert collect_sorted_tuples(neighbors) == brute_force_search(
        codes_by_id, range(0, 600, 20), 5
    )
    assert sum("MapInArrow" in plan for plan in written_plans) == 1


@pytest.mark.parametrize("cell_bits", [0, 3, 16])
def test_searching_all_cells_and_radii_returns_each_row_once(cell_bits):
    row_codes, query_codes = np.split(
        np.random.default_rng(1).integers(2**16, size=(3, 34), dtype=np.uint16),
        [30],
        axis=1,
    )
    actual = []
    for segment, cells in enumerate(row_codes.astype(int) >> (16 - cell_bits)):
        for row_indices in (np.flatnonzero(cells == cell) for cell in set(cells)):
            table = SegmentTable(
                segment, cell_bits, row_indices, row_codes[:, row_indices]
            )
            for matches in table.search(query_codes, np.full(4, 48), range(17), k=30):
                actual += zip(*matches, strict=True)
    distances = np.bitwise_count(query_codes[:, :, None] ^ row_codes[:, None]).sum(
        axis=0
    )
    assert sorted(actual) == [
        (*pair, distance) for pair, distance in np.ndenumerate(distances)
    ]


def test_handles_dirty_rows_fewer_than_k_rows_and_empty_input(spark):
    rows = [
        (1, b"\1"),
        (1, b"\1"),
        (1, b"\7"),
        (2, b"\xfe\xff"),
        (3, None),
        (None, b"\1"),
        (4, b""),
    ]
    codes_df = codes(spark, rows).selectExpr("*", "0 AS part", "0 AS distance")
    neighbors = find_nearest_codes(codes_df, codes_df.where("id = 1"), shard_rows=1)
    assert collect_sorted_tuples(neighbors) == [
        (1, 1, 1, 0),
        (1, 2, 4, 1),
        (1, 3, 2, 16),
    ]
    assert (
        find_nearest_codes(codes(spark, []), codes_df).collect()
        == find_nearest_codes(codes_df, codes(spark, [])).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [
        ([0.5, 0.0, -1.0, None, float("nan"), 2.0, 0.0, 1.0, 3.0],),
        ([],),
        (None,),
    ]
    signs = create_local_df(spark, vectors, "vector array<float>").select(
        sign_code(col("vector"))
    )
    assert [row[0] for row in signs.collect()] == [
        bytes([0b10000101, 0b10000000]),
        None,
        None,
    ]
