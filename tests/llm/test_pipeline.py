import pytest

import corpus_pipeline
from sparecast.frames import create_local_df
from sparecast.llm.storage import materialize_table
from tests.llm.corpora import edited, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    items = create_local_df(
        spark, [(0, random_text(99, 30))], "item_id long, text string"
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, ranks):
    footer = random_text(1, 12)
    article = random_text(2, 300)
    texts = {
        1: f"{article}\n{footer}",
        2: f"{random_text(3, 50)}\n{footer}",
        3: None,
        4: "12 34",
        5: f"{article}\n{footer}",
        # This near-duplicate is rewrapped, so it shares no lines with the article.
        6: "".join(
            word + " \n"[i % 10 == 9]
            for i, word in enumerate(edited(article, 0, 2).split())
        ),
        7: f"{random_text(4, 60)} {random_text(99, 30)}",
        None: random_text(5, 20),
    }
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    colliding_columns = (
        "n_lines",
        "N_Removed",
        "score",
        "leaks",
        "document",
        "ids",
        "a.b",
    )
    docs = create_local_df(spark, [*rows, rows[1]], SCHEMA).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in colliding_columns)
    )

    schema, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, folder))
        assert docs.dtypes == schema
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 2, 2, 5, 6, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 7],
        [0, 1, 2],
    ]
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"}
        for row in docs.collect()
    )

    vocabulary = list(ranks)
    encoded = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        .where("lossless AND n_tokens = size(ids)")
        .collect()
    )
    decoded = {
        row.doc_id: b"".join(vocabulary[token_id] for token_id in row.ids).decode()
        for row in encoded
    }
    assert decoded == {1: texts[1], 2: random_text(3, 50), None: texts[None]}


def test_end_to_end_run_fully_drops_near_duplicate_and_keeps_long_text(spark, folder):
    article = "\n".join(random_text(seed, 12) for seed in range(30))
    long_text = random_text(50, 40_000)
    texts = [article, edited(article, 1, 3), article, "", long_text]
    texts += [
        f"{random_text(60, 40)}\n{random_text(0, 12)}",
        f"hi\n{random_text(0, 12)}",
    ]
    rows = [(doc_id, text, "xx", "s", len(text)) for doc_id, text in enumerate(texts)]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).select("doc_id", "lossless")
    assert sorted(result.collect()) == [(0, True), (4, True), (5, True), (6, True)]


def test_handles_empty_corpus(spark, folder):
    create_local_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "ids", "lossless"],
        0,
    )
