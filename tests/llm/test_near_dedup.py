from collections import Counter

import numpy as np
import pytest
import regex

from sparecast.llm.bag_minhash import compute_signatures
from sparecast.llm.near_dedup import drop_near_duplicates, duplicate_classes
from tests.builders import collect_by_key, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    edited,
    random_text,
    build_dirty_documents,
    split_words,
)


def bag(text):
    words = [
        regex.sub(r"\p{P}", "", word.decode().lower()) or word
        for word in split_words(text)
    ]
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5], [7]),
        ([3, 20], [30, 7]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1000, 1, 0, 37], [700, 90, 5, 37]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    weights, match_rates = np.array([one, other]), []
    for seed in range(20):
        elements = np.tile(
            np.random.default_rng(seed).integers(2**63, size=len(one), dtype=np.uint64),
            (2, 1),
        )
        sig_a, sig_b = compute_signatures(
            elements[weights > 0], weights[weights > 0], (weights > 0).sum(axis=1), 64
        )
        match_rates.append(np.mean(sig_a == sig_b))
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.045)
    assert np.var(match_rates) < 2.2 * similarity * (1 - similarity) / 64


def test_signature_is_independent_of_other_bags_and_element_order():
    elements = np.arange(1, 41, dtype=np.uint64)
    weights = np.arange(1, 41)
    signatures = compute_signatures(elements, weights, np.array([10, 0, 30]), 32)
    assert np.array_equal(
        signatures[2],
        compute_signatures(elements[:9:-1], weights[:9:-1], np.array([30]), 32)[0],
    )
    assert np.isinf(signatures[1]).all()


def test_duplicate_classes_match_brute_force(spark):
    passage = random_text(1, 40)
    long_text = random_text(2, 20_000)
    texts = [
        edited(random_text(seed % 3 + 10, 150), seed, seed % 8) for seed in range(72)
    ]
    texts += [f"{passage} {random_text(seed, 12)}" for seed in range(100, 120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "",
        None,
        "SAME text,\ttwice!",
        *(" ".join([passage] * repeats) for repeats in (2, 9, 10)),
    ]
    texts += [long_text, edited(long_text, 0, 300)]

    rows = collect_by_key(duplicate_classes(documents(spark, texts)), "doc_id")
    expected = find_connected_components(dict(enumerate(map(bag, texts))), 0.8)
    sizes = Counter(expected.values())
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc_id: (root, sizes[root]) for doc_id, root in expected.items()
    }
    assert [
        rows[doc_id].class_size for doc_id in range(len(texts) - 5, len(texts))
    ] == [1, 2, 2, 2, 2]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = build_dirty_documents(
        spark, "one short text", "node", "root", "document", "class_id"
    )
    assert collect_sorted_tuples(duplicate_classes(docs)) == [
        (1, 1, 3),
        (1, 1, 3),
        (None, 1, 3),
        (None, None, 1),
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == [
        (1, "one short text", *["mine"] * 5),
        (None, None, *["mine"] * 5),
    ]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    texts = [
        random_text(1, 200),
        random_text(2, 200),
        random_text(1, 200),
        edited(random_text(2, 200), 0, 1),
        None,
        "",
    ]
    deduped_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 4, 5]
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
