import random
from collections import Counter

import pytest

from sparecast.errors import ConfigurationError
from sparecast.frames import create_local_df
from sparecast.llm import linking, storage
from sparecast.llm.union_find import union_find
from tests.builders import collect_column_by_key
from tests.llm.corpora import find_connected_components


def build_edges(spark, pairs):
    return create_local_df(spark, pairs, "a long, b long")


def test_union_find_merges_chains_and_stars_and_extends_existing_forest(spark):
    chain = random.Random(0).sample(range(40), 40)
    star = [(200, leaf) for leaf in range(100, 130)]
    forest = union_find(
        build_edges(
            spark,
            [*zip(chain, chain[1:], strict=False), *star, *star, (7, 7), (300, 300)],
        )
    )
    roots = {node: 0 for node in range(1, 40)} | {
        node: 100 for node in [*range(101, 130), 200]
    }
    assert collect_column_by_key(forest, "root", key="node") == roots
    extended = union_find(build_edges(spark, [(39, 200), (-5, 129)]), forest)
    assert collect_column_by_key(extended, "root", key="node") == dict.fromkeys(
        [*roots, 0, 100], -5
    )


def test_large_bucket_clusters_match_brute_force_without_enumerating_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_ROWS", 16)
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    shared_items = [rng.getrandbits(64) - 2**63 for _ in range(140)]
    # The hub (node 0) is not similar to any other set, and the other set sizes span a bitmap width boundary.
    sets = {0: [1, 2, 3]}
    for node in range(1, 120):
        unique_items = [rng.getrandbits(64) - 2**63 for _ in range(rng.randint(0, 25))]
        sets[node] = rng.sample(shared_items, rng.randint(108, 132)) + unique_items
    contents = create_local_df(spark, sets.items(), "node long, content array<long>")
    pair_counts = []
    original_fn = linking._with_similarity
    monkeypatch.setattr(
        linking,
        "_with_similarity",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_fn(pairs, *args),
    )

    buckets = contents.selectExpr("node", "1L AS bucket")
    forest = linking.cluster_by_similarity(
        buckets, lambda _: contents, lambda x: x, 0.8
    )
    expected = find_connected_components(
        {node: Counter(items) for node, items in sets.items()}, 0.8
    )
    assert 1 < len(set(expected.values())) < 115
    assert collect_column_by_key(forest, "root", key="node") == {
        node: root for node, root in expected.items() if node != root
    }
    assert sum(pair_counts) < 5 * len(sets)


def test_skips_intersection_when_union_size_rules_out_a_match(spark):
    sets = {0: [1, 2, 3, 4, 5], 1: [1, 2, 3, 4], 2: [1, 2, 7, 8, 9], 3: [1] * 9}
    contents = create_local_df(spark, sets.items(), "node long, content array<long>")
    scored = linking._with_similarity(
        build_edges(spark, [(1, 0), (2, 0), (3, 0)]), contents, lambda x: x, None, 0.8
    )
    assert collect_column_by_key(scored, "similarity", key="a") == {
        1: 0.8,
        2: None,
        3: 0.2,
    }


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 3)
    plans = [
        storage.materialize_lookup(spark.range(num_rows))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        for num_rows in (3, 4)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ConfigurationError, match="threshold"):
        linking.cluster_by_similarity(spark.range(0), None, None, 0)


def test_bitmaps_are_built_per_row_without_shuffle(spark, capsys):
    rng = random.Random(2)
    sets = {
        size: [rng.getrandbits(64) - 2**63 for _ in range(size)]
        for size in (1, 32, 33, 64, 70, 5000)
    }
    sets |= {-1: [-(2**63), 2**63 - 1, -1, 0, 0], -2: list(range(300))}
    bitmaps = linking._build_bitmaps(
        create_local_df(spark, sets.items(), "node long, items array<long>"), 0.8
    )
    bitmaps.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Generate") == 1
        and "Aggregate" not in plan
        and "Exchange" not in plan
    )

    rows = bitmaps.collect()
    assert sorted(row.node for row in rows if row.own_scale) == sorted(sets)
    for row in rows:
        items = set(sets[row.node])
        words = [0] * 2**row.scale
        for item in items:
            words[(item + 2**63) >> (64 - row.scale)] ^= 1 << (item & 63)
        assert (row.size, [word % 2**64 for word in row.bitmap]) == (len(items), words)


def test_remaining_cross_cluster_pairs_are_verified_only_if_closest_pair_fails(spark):
    rows = [
        (outlier, member, 0, outlier, member / 100)
        for outlier in (101, 102, 103)
        for member in range(10)
    ]
    pairs = create_local_df(
        spark, rows, "a long, b long, low_root long, high_root long, distance double"
    )
    checked_nodes = []

    def verify_pairs(candidates):
        checked_nodes.extend(row.a for row in candidates.collect())
        return candidates.select("a", "b").where("a = 101 OR a = 102 AND b = 9")

    assert sorted(
        map(tuple, linking._find_cross_cluster_edges(pairs, verify_pairs).collect())
    ) == [(101, 0), (102, 9)]
    assert Counter(checked_nodes) == {101: 1, 102: 10, 103: 10}
