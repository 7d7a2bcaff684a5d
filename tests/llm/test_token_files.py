import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparecast.errors import NotStoredError
from sparecast.frames import create_local_df
from sparecast.llm import queries, text_encoder, token_files
from sparecast.llm.re_pair import Grammar, compress
from sparecast.llm.text_encoder import TextEncoder, read_tokenizer
from sparecast.llm.token_files import ShardingSettings, TokenFiles, write_token_files
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    build_dirty_documents,
)

END = 1
# Synthetic text fragments that splitting on word boundaries could mishandle.
PIECES = [
    *"as.,'^ İΣé\u0301\xa0\x1f\x85\n\x0b7中",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\u1100",
    "\u1161",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer()


@pytest.fixture(scope="module")
def ids_of(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(scope="module")
def encoder(tokenizer_json):
    return TextEncoder(tokenizer_json)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40))),
    st.data(),
)
def test_grammar_round_trips_any_slice(repeats, data):
    ids = [id_ for pattern, count in repeats for id_ in pattern * count]
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.decode().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([5, 6, 7, 9, 6, 7] * 4096, np.uint32))
    assert grammar.terminals[grammar.rules[0]].tolist() == [6, 7]
    assert (
        grammar.lengths[len(grammar.terminals) :].tolist()
        == grammar.lengths[grammar.rules].sum(axis=1).tolist()
    )
    assert len(grammar.to_bytes()) < 300


@pytest.mark.parametrize(
    ("vocabulary", "symbol_bytes"), [(300, 2), (49_000, 2), (200_000, 4)]
)
def test_large_alphabets_and_long_sequences(vocabulary, symbol_bytes):
    rng = np.random.default_rng(0)
    ids = np.tile(rng.integers(0, vocabulary, 150_000, np.uint32), 4)
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert grammar.sequence.itemsize == symbol_bytes and len(grammar.sequence) < len(
        ids
    )
    assert np.array_equal(grammar.decode(), ids)
    for start in [*grammar.marks.tolist()[:3], *rng.integers(0, len(ids), 20)]:
        assert np.array_equal(
            grammar.extract(start, start + 3_000), ids[start : start + 3_000]
        )


def test_grammar_rejects_truncated_bytes():
    with pytest.raises(ValueError, match="no complete grammar"):
        Grammar.from_bytes(compress(np.arange(9)).to_bytes()[:-2])


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join) | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    [encoded] = encoder.encode([pa.array(["skipped.", *texts])[1:]])
    assert encoded.ids.tolist() == [id_ for text in texts for id_ in ids_of(text)[:-1]]
    assert encoded.sizes.tolist() == [len(ids_of(text)) - 1 for text in texts]


def test_word_cache_ignores_case_and_trailing_punctuation(tokenizer_json, ids_of):
    encoder = TextEncoder(tokenizer_json)
    text = "valve Valve! VALVE? valve; caf\xe9, Caf\xe9!"
    assert next(encoder.encode([pa.array([text])])).ids.tolist() == ids_of(text)[:-1]
    assert sorted(encoder._words.to_pylist()) == [
        "!",
        ",",
        ";",
        "?",
        "caf\xe9",
        "valve",
    ]


def test_encoder_matches_tokenizer_on_trailing_punctuation_and_combining_marks(
    encoder, ids_of
):
    # Synthetic words that pair every Latin-1 character with ASCII punctuation.
    prefixes = [*map(chr, range(1, 0x180)), *PIECES]
    suffixes = [
        *map(chr, range(0x21, 0x41)),
        "|",
        "\u030c",
        "\u0331",
        "=\u0338",
        "<|endoftext|>",
        "'S",
    ]
    texts = [
        " ".join(f"{prefix}{suffix} Ab{prefix}{suffix}s" for suffix in suffixes)
        for prefix in prefixes
    ]
    [encoded] = encoder.encode([pa.array(texts)])
    assert encoded.ids.tolist() == [id_ for text in texts for id_ in ids_of(text)[:-1]]


def test_words_are_reencoded_after_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(text_encoder, "_MOST_KNOWN_WORDS", 20)
    for text in [random_text(1, 50), random_text(2, 50), random_text(1, 60)]:
        assert (
            next(encoder.encode([pa.array([text])])).ids.tolist() == ids_of(text)[:-1]
        )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    [encoded] = TextEncoder(tokenizer_json).encode([pa.array(texts)])
    assert encoded.ids.tolist() == [
        id_ for encoding in expected for id_ in encoding.ids
    ]


def test_reads_documents_and_spans_across_shards(
    spark, tmp_path, tokenizer_json, ids_of, monkeypatch
):
    monkeypatch.setattr(token_files, "_IDS_PER_PAGE", 500)
    monkeypatch.setattr(token_files, "_SPANS_PER_TASK", 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 150) for seed in range(30)),
        random_text(0, 40_000),
        "x" * 100_000,
    ]
    docs_df = documents(spark, texts).repartition(3)
    files = write_token_files(
        docs_df,
        str(tmp_path / "ids"),
        tokenizer_json,
        END,
        ShardingSettings(shard_bytes=2_000),
    )
    doc_tokens = [ids_of(text) for text in texts]
    offsets = accumulate(map(len, doc_tokens), initial=0)
    stream = list(chain(*doc_tokens))
    assert collect_sorted_tuples(files.documents()) == [
        (n, next(offsets), len(ids), pack_token_ids(ids))
        for n, ids in enumerate(doc_tokens)
    ]

    spans = sorted(
        [
            (-5, 3),
            (0, 2**62),
            (len(stream) - 1, 2**40),
            *((n, n + 700) for n in range(0, 9000, 97)),
        ]
    )
    empty_spans = [(4, 4), (9, 2), (-9, 0), (len(stream), 2**62), (None, 5), (5, None)]
    result_df = files.spans(
        create_local_df(spark, spans * 2 + empty_spans, "start long, stop long")
    )
    assert collect_sorted_tuples(result_df) == [
        (start, stop, pack_token_ids(stream[max(start, 0) : stop]))
        for start, stop in spans
    ]


def test_reads_documents_by_id_and_training_windows(
    spark, tmp_path, tokenizer_json, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 150) for seed in range(12)),
        random_text(0, 5_000),
    ]
    sharding = ShardingSettings(shard_bytes=1_000)
    files = write_token_files(
        documents(spark, texts), str(tmp_path / "ids"), tokenizer_json, END, sharding
    )
    all_rows = collect_sorted_tuples(files.documents())
    stream = list(chain(*map(ids_of, texts)))
    assert collect_sorted_tuples(files.contents()) == [row[:3] for row in all_rows]
    requested_df = create_local_df(
        spark,
        [(n, 1) for n in (0, 9, 9, len(texts) - 1, -7, None)],
        "doc_id long, start int",
    )
    assert collect_sorted_tuples(files.fetch(requested_df)) == [
        all_rows[0],
        all_rows[9],
        all_rows[-1],
    ]

    for length in (1, 1024, len(stream) + 1):
        expected = [
            pack_token_ids(stream[start : start + length])
            for start in range(0, len(stream), length)
        ]
        assert collect_sorted_tuples(files.windows(length)) == list(enumerate(expected))


def test_long_texts_are_encoded_in_bounded_batches(
    spark, tmp_path, tokenizer_json, monkeypatch
):
    batch_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)
    original_cut = token_files._cut

    def cut_spy(docs, text_bytes):
        batch_count.add(1)
        oversized_count.add(docs.nbytes > 6 << 20)
        return original_cut(docs, text_bytes)

    monkeypatch.setattr(token_files, "_cut", cut_spy)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs_df = spark.range(800).selectExpr(
        "id AS doc_id", "repeat('something ', 5000) AS text"
    )
    files = write_token_files(docs_df, str(tmp_path / "ids"), tokenizer_json, END)
    assert collect_sorted_tuples(files.contents()) == [
        (n, 5001 * n, 5001) for n in range(800)
    ]
    assert batch_count.value > 0 == oversized_count.value
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(
    spark, tmp_path, tokenizer_json, ids_of
):
    docs_df = build_dirty_documents(spark, "some words", "shard", "start", "ids")
    rows = (
        write_token_files(docs_df, str(tmp_path / "ids"), tokenizer_json, END)
        .documents()
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == [None, None, 1, 1]
    assert sorted(row.ids for row in rows) == sorted(
        [pack_token_ids([END]), *[pack_token_ids(ids_of("some words"))] * 3]
    )


def test_empty_input_writes_empty_files_and_reading_incomplete_output_raises(
    spark, tmp_path, tokenizer_json
):
    files = write_token_files(
        documents(spark, []), str(tmp_path / "ids"), tokenizer_json, END
    )
    assert (
        files.documents().isEmpty()
        and files.spans(
            create_local_df(spark, [(-1, 5)], "start long, stop long")
        ).isEmpty()
    )
    assert (
        files.windows(8).isEmpty()
        and files.fetch(create_local_df(spark, [(1,)], "doc_id long")).isEmpty()
    )
    with pytest.raises(NotStoredError):
        TokenFiles(spark, str(tmp_path)).documents()


def test_digest_query_matches_tokenizer_on_sample_corpus(spark, corpus_dir, ids_of):
    doc_tokens = sorted(
        (row["doc_id"], ids_of(row["text"]))
        for row in read_rows(corpus_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in doc_tokens), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in doc_tokens
    ]
    assert (
        collect_sorted_tuples(queries.token_file_digests(spark, corpus_dir)) == expected
    )
