import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from sparecast.errors import ConfigurationError
from sparecast.frames import create_local_df
from sparecast.llm import bpe, queries
from sparecast.llm.merge_replay import MergeTable, replay_merges
from sparecast.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.builders import collect_by_key, collect_column_by_key, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    build_dirty_documents,
)


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_digests_match_tiktoken(spark, corpus_dir, ranks):
    rows = collect_by_key(queries.bpe_round_trip(spark, corpus_dir), "doc_id")
    encode = build_tiktoken_encoder(ranks)
    for doc in read_rows(corpus_dir, "documents"):
        text = doc["text"] or ""
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, encode(text))), text)
        ]
        assert rows.pop(doc["doc_id"])[1:] == (len(encode(text)), *digests)
    assert not rows


def test_round_trip_preserves_long_runs_and_unicode_with_small_blocks(
    spark, ranks, monkeypatch
):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(bpe, "_BLOCK_IDS", 5_000)
    unicode_chars = "".join(
        map(chr, [*range(0x800), *range(0x2000, 0x2070), *range(0x3000, 0x3100)])
    )
    texts = [*EDGE_CASE_TEXTS, "a" * 20_001, " " * 9_000, "=-" * 4_000]
    texts += [
        random_text(1, 2_000).replace(" ", ""),
        random_text(2, 3_000, unicode_chars),
    ]
    rows = collect_by_key(
        bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks), "doc_id"
    )
    encode = build_tiktoken_encoder(ranks)
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id].ids, rows[doc_id].decoded) == (
            encode(text or ""),
            (text or "").encode(),
        )


@pytest.mark.parametrize("seed", range(25))
def test_replay_matches_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    shuffled_ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(200)]
    token_ids = replay_merges(
        pa.array(words).cast(pa.binary()), MergeTable(shuffled_ranks)
    )
    assert token_ids.to_pylist() == list(
        map(build_tiktoken_encoder(shuffled_ranks), words)
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [len(ranks)],
        [-1],
        [ranks[b"a"], None],
    ]
    decoded = bpe.decode(
        create_local_df(spark, enumerate(id_lists), "doc_id long, ids array<int>"),
        ranks,
    )
    assert collect_column_by_key(decoded, "decoded", key="doc_id") == dict(
        enumerate([b"a\xff", b"", b"", None, None, None])
    )


def test_round_trip_handles_dirty_rows_and_invalid_utf8(spark, ranks):
    docs = build_dirty_documents(spark, "a", "ids", "result")
    rows = collect_sorted_tuples(
        bpe.round_trip(docs, ranks).select("doc_id", "ids", "result")
    )
    assert rows == [
        (doc_id, ids, "mine")
        for doc_id, ids in [(1, [64]), (1, [64]), (None, []), (None, [64])]
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert bpe.round_trip(invalid_utf8_df, ranks).first().decoded == "a\ufffd".encode()


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ConfigurationError, match="lacks a token"):
        read_ranks(tmp_path / "ranks")
