import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sparecast.frames import create_local_df
from sparecast.llm import qgram_filter, queries
from sparecast.llm.decontamination import drop_contaminated, find_leaks
from sparecast.llm.qgram_filter import MatchSettings, QGramIndex
from tests.builders import collect_column_by_key, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    build_dirty_documents,
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def min_edit_distance(passages, text):
    """Return the minimum edit distance from any of the equal-length `passages` to a substring of `text`, using full DP."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    rows = np.zeros((len(passages), len(text) + 1), int)
    for pattern_chars in np.array(list(map(list, passages))).T:
        rows = np.c_[
            rows[:, 0] + 1,
            np.minimum(
                rows[:, :-1] + (chars != pattern_chars[:, None]), rows[:, 1:] + 1
            ),
        ]
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
    return int(rows.min())


def corrupt_text(text, num_edits, rng):
    """Apply `num_edits` random insertions, deletions and substitutions to `text`."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", f"b{text[pos]}"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(40, error_rate=0.1, q=5, min_chars=10)]
)
@pytest.mark.parametrize("seed", range(6))
def test_qgram_filter_matches_full_alignment(seed, matching, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 500)
    monkeypatch.setattr(qgram_filter, "_ALIGNMENTS_AT_ONCE", 64)
    rng = random.Random(seed)

    def noise(min_length, max_length):
        return "".join(
            rng.choices("abcd"[: 2 + seed % 3], k=rng.randint(min_length, max_length))
        )

    items = [noise(20, 110) for _ in range(5)]
    width = matching.passage_chars
    texts = [
        noise(0, 30)
        + corrupt_text(rng.choice(items), rng.randint(0, 12), rng)
        + noise(0, 30)
        for _ in range(50)
    ]
    index = QGramIndex(pa.array(range(5)), pa.array(items), matching)
    for text, leaks in zip(
        texts, index.leaks(pa.array(texts)).to_pylist(), strict=True
    ):
        expected = {}
        for item_id, item in enumerate(items):
            passages = [
                item[start : start + width]
                for start in range(max(len(item) - width, 0) + 1)
            ]
            max_edits = (
                int(len(passages[0]) * matching.error_rate)
                if len(item) >= matching.min_chars
                else 0
            )
            if (edits := min_edit_distance(passages, text)) <= min(
                max_edits, len(passages[0]) // matching.q - 1
            ):
                expected[item_id] = edits
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected


def test_detects_sixty_char_excerpts_with_four_edits():
    rng = random.Random(0)
    item = random_text(1, 200).replace(" ", "")
    excerpts = [corrupt_text(item[start : start + 60], 4, rng) for start in range(500)]
    assert all(
        QGramIndex(pa.array([1]), pa.array([item]), MatchSettings())
        .leaks(pa.array(excerpts))
        .to_pylist()
    )


def test_alignment_count_does_not_grow_with_repetitive_text_length(monkeypatch):
    index = QGramIndex(pa.array([1]), pa.array(["0 " * 500]), MatchSettings())
    counts = []
    original_align = QGramIndex._align

    def spy_align(self, chars, items, *args):
        counts[-1] += len(items)
        return original_align(self, chars, items, *args)

    monkeypatch.setattr(QGramIndex, "_align", spy_align)
    for num_zeros in (3_000, 500_000):
        counts.append(0)
        [[leak]] = index.leaks(pa.array(["0 " * num_zeros])).to_pylist()
        assert (leak["edits"], leak["start"], leak["end"]) == (0, 0, 2 * num_zeros - 1)
    assert counts[1] <= counts[0]


def test_short_items_are_reported_but_only_drop_documents_they_cover(spark):
    question = "下列哪一个城市是这个国家的首都，为什么？"
    docs = documents(spark, [question, "Yes, and much else."])
    items = benchmark(spark, [(1, question), (2, "yes")])
    leaks = collect_column_by_key(find_leaks(docs, items), "leaks", key="doc_id")
    assert leaks == {0: [(1, 0, 0, len(question) - 1, True)], 1: [(2, 0, 0, 3, True)]}
    assert collect_sorted_tuples(drop_contaminated(docs, items).select("doc_id")) == [
        (1,)
    ]


@pytest.mark.parametrize("index_chars", [10_000, 150])
def test_reformatted_partial_and_split_passages(spark, index_chars):
    item = random_text(1, 40)
    other_item = random_text(2, 12)
    prefix = f"Él dijo 👍: {random_text(3, 20_000)} ... "
    reformatted = item.upper().replace(" ", " ,\n ")
    texts = [
        f"{prefix}{reformatted}! And so on.",
        item[60:160],
        item[:50],
        item[50:100],
        f"{other_item}? {item}",
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(
        spark,
        [
            (7, item),
            (9, item),
            (8, other_item),
            (1, "same text twice"),
            (2, None),
            (None, ""),
        ],
    )
    leaks = collect_column_by_key(
        find_leaks(documents(spark, texts), items, index_chars=index_chars),
        "leaks",
        key="doc_id",
    )
    assert leaks.pop(0) == [(7, 0, len(prefix), len(prefix + reformatted), False)]
    assert (
        leaks.pop(len(texts) - 1) == leaks.pop(len(texts) - 2) == [(1, 0, 0, 15, True)]
    )
    assert {
        doc_id: [leak.item_id for leak in matches]
        for doc_id, matches in leaks.items()
        if matches
    } == {1: [7], 4: [7, 8]}


def test_flags_all_verbatim_matches_and_only_documents_with_ngram_overlap(
    spark, corpus_dir
):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(n)), strict=False))

    items = [
        item["text"] for item in read_rows(corpus_dir, "benchmark") if item["text"]
    ]
    item_ngrams = set().union(*(extract_ngrams(item, 6) for item in items))
    docs = read_rows(corpus_dir, "documents")
    verbatim_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in (doc["text"] or "") for item in items)
    }
    overlapping_ids = {
        doc["doc_id"] for doc in docs if extract_ngrams(doc["text"], 6) & item_ngrams
    }
    flags = collect_column_by_key(
        queries.benchmark_leaks(spark, corpus_dir), "contaminated", key="doc_id"
    )
    assert len(flags) == len(docs)
    assert (
        set()
        < verbatim_ids
        <= {doc_id for doc_id, flag in flags.items() if flag}
        <= overlapping_ids
    )


def test_handles_dirty_rows_and_empty_benchmark(spark):
    docs = build_dirty_documents(spark, random_text(1, 10), "leaks")
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark(spark, [(None, random_text(1, 10))]))
    ) == [(None, None, "mine", "mine")]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
