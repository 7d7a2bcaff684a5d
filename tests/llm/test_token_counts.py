import math
from functools import cache

import pytest
import regex

from sparecast.errors import ConfigurationError
from sparecast.llm import queries, token_counts
from sparecast.llm.token_counts import count_tokens, zipf_scores
from sparecast.llm.vocabulary import SPLIT_PATTERN
from tests.builders import collect_by_key, collect_sorted_tuples
from tests.llm.corpora import documents, read_rows, build_dirty_documents

BYTE_SCORES = {bytes([byte]): -10.0 for byte in range(256)}


def test_token_counts_match_per_word_reference_segmentation(spark, corpus_dir, ranks):
    scores = zipf_scores(ranks)
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)

    @cache
    def find_best_split(word):
        candidates = (
            (word[:i], *find_best_split(word[i:]))
            for i in range(1, len(word) + 1)
            if word[:i] in scores
        )
        return max(
            ((scores[token] + score, count + 1) for token, score, count in candidates),
            default=(0, 0),
        )

    rows = collect_by_key(queries.token_counts(spark, corpus_dir), "doc_id")
    for doc in read_rows(corpus_dir, "documents"):
        splits = [
            find_best_split(word.encode())
            for word in regex.findall(SPLIT_PATTERN, doc["text"] or "")
        ]
        expected = (
            len(splits),
            sum(count for _, count in splits),
            pytest.approx(sum(score for score, _ in splits)),
        )
        assert rows.pop(doc["doc_id"])[1:] == expected
    assert not rows


def test_segmentation_maximizes_score_and_breaks_ties_by_longest_last_token(spark):
    scores = BYTE_SCORES | {
        b"abc": -1.0,
        b"ab": -2.0,
        b"cde": -2.0,
        b"xy": -20.0,
        b"zz": -1.0,
    }
    counts_df = count_tokens(
        documents(spark, ["abcde", "abc,ab", "xy", "z" * 100_001]), scores
    )
    assert collect_sorted_tuples(counts_df.drop("text")) == [
        (0, 1, 2, -4),
        (1, 3, 3, -13),
        (2, 1, 1, -20),
        (3, 1, 50_001, -50_010),
    ]


def test_trie_shares_nodes_for_common_prefixes():
    trie = token_counts._Trie([b"tea", b"team", b"ten", b"to"])
    assert (bytes(trie.labels), list(trie.depths)) == (b"teamno", [1, 2, 3, 4, 3, 2])
    assert list(trie.terminals) == [3, 4, 5, 6]


def test_handles_dirty_and_empty_input_and_rejects_incomplete_vocabulary(spark):
    docs_df = build_dirty_documents(spark, "ab", "n_tokens", "result")
    rows = collect_sorted_tuples(
        count_tokens(docs_df, BYTE_SCORES).select("doc_id", "n_tokens", "result")
    )
    assert rows == [
        (1, 2, "mine"),
        (1, 2, "mine"),
        (None, 0, "mine"),
        (None, 2, "mine"),
    ]
    assert count_tokens(documents(spark, []), BYTE_SCORES).collect() == []
    with pytest.raises(ConfigurationError, match="single byte"):
        count_tokens(docs_df, {b"a": 0.0})
