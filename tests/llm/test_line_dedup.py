import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from sparecast.llm import line_dedup, queries
from sparecast.llm.line_dedup import dedup_lines
from tests.builders import collect_by_key, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    edited,
    random_text,
    read_rows,
    build_dirty_documents,
)


def reference_line_dedup(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
    }
    trimmed = {position: line.strip(" \t\r") for position, line in lines.items()}
    shingles = {
        position: Counter(
            {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
            if line
            else ()
        )
        for position, line in trimmed.items()
    }
    first_positions = set(find_connected_components(shingles, 0.8).values())
    return [
        text
        and "\n".join(
            line
            for position, line in lines.items()
            if position[0] == doc_id and position in first_positions
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("use_numpy", [False, True])
def test_matches_brute_force_and_uses_python_workers_only_with_numpy(
    spark, written_plans, use_numpy
):
    originals = [random_text(seed, 20 + 5 * seed) for seed in range(8)]
    # Consecutive lines in the chain are near-duplicates, but the first and last have low similarity.
    edit_chain = [random_text(50, 60)]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], step, 2))
    texts = [
        "\n".join(edited(line, doc_id, doc_id % 5) for line in originals)
        for doc_id in range(12)
    ]
    texts += [*edit_chain[::-1], *EDGE_CASE_TEXTS, "a\0"]
    texts += [
        "short\n\n short\r\nshort!\n",
        f"{random_text(60, 9)}\n" * 3,
        "x" * 50_000,
        "x" * 9,
    ]

    result = dedup_lines(documents(spark, texts), use_numpy=use_numpy)
    rows = collect_by_key(result, "doc_id")
    assert [rows[doc_id].text for doc_id in range(len(texts))] == reference_line_dedup(
        texts
    )
    assert [rows[doc_id].n_removed for doc_id in range(12, 25)] == [0] + [1] * 12
    assert rows[len(texts) - 4][1:] == ("short\n\nshort!\n", 3, 1)
    plans = "".join(
        [*written_plans, result._jdf.queryExecution().executedPlan().toString()]
    )
    assert bool(re.search("Python|Pandas|Arrow", plans)) == use_numpy
    assert not re.search("Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("use_numpy", [False, True])
def test_recall_is_high_at_similarity_threshold(spark, use_numpy):
    # A 107-character line has 100 shingles, 80 of which are in its 87-character prefix.
    lines = [random_text(seed, 40).replace(" ", "_")[:107] for seed in range(1500)]
    docs = documents(spark, [f"{line}\n{line[:87]}" for line in lines])
    total_removed = dedup_lines(docs, use_numpy=use_numpy).groupBy().sum("n_removed")
    assert 0.99 * len(lines) <= total_removed.first()[0] <= len(lines)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = build_dirty_documents(
        spark, "one line", "lines", "kept", "document", "node", "N_LINES"
    )
    deduped_df = dedup_lines(docs).where(
        "concat(lines, kept, document, node, `a.b`) = repeat('mine', 5)"
    )
    actual = collect_sorted_tuples(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed")
    )
    assert actual == [(1, "", 1, 1), (None, "one line", 1, 0), (None, None, 0, 0)]


def test_removes_all_duplicate_lines_from_sample_corpus(spark, corpus_dir):
    rows = queries.line_dedup(spark, corpus_dir).collect()
    remaining = [
        line
        for row in rows
        for line in (row.text or "").split("\n")
        if line.strip(" \t\r")
    ]
    assert len(rows) == len(read_rows(corpus_dir, "documents"))
    assert (
        len(set(remaining))
        == len(remaining)
        == sum(row.n_lines - row.n_removed for row in rows)
    )


def test_query_does_not_use_python_workers(spark, tmp_path, written_plans):
    line = random_text(1, 60)
    documents(spark, [line, f"{line}!"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.line_dedup(spark, str(tmp_path))
    assert collect_sorted_tuples(result.select("doc_id", "text")) == [
        (0, line),
        (1, ""),
    ]
    plans = "".join(
        [*written_plans, result._jdf.queryExecution().executedPlan().toString()]
    )
    assert not re.search("Python|Pandas|Arrow", plans)


def test_line_numbers_are_aggregated_after_shuffle_and_session_conf_is_unchanged(
    spark, capsys
):
    conf_key = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
    original_value = spark.conf.get(conf_key)
    result = dedup_lines(documents(spark, ["one\ntwo", "two\nthree"]))
    result.explain()
    _, child_plan = capsys.readouterr().out.split("partial_collect_list(line_no")
    assert "Exchange hashpartitioning(document" in child_plan.splitlines()[1]
    assert collect_sorted_tuples(result.select("doc_id", "text")) == [
        (0, "one\ntwo"),
        (1, "three"),
    ]
    assert spark.conf.get(conf_key) == original_value


def test_first_occurrences_come_from_line_signatures_without_rescanning_texts(
    spark, capsys
):
    line = random_text(3, 60)
    result = dedup_lines(
        documents(spark, [f"own\n{line}!", f"{line}\nown\nother", f"other\n{line}?"])
    )
    result.explain()
    assert "posexplode" not in capsys.readouterr().out
    assert collect_sorted_tuples(result.select("doc_id", "text")) == [
        (0, f"own\n{line}!"),
        (1, "other"),
        (2, ""),
    ]


def test_band_key_from_min_ranks_matches_minhash_even_with_empty_parts(spark):
    ranks = spark.range(300).selectExpr("explode(sequence(0, id % 20)) AS at", "id")
    masks = (-(2**63), -(2**62), 0, 2**62)
    keys = (
        ranks.withColumn("band", xxhash64("id", "at"))
        .groupBy("id")
        .agg(
            xxhash64(
                *(F.min(col("band").bitwiseXOR(lit(mask))) for mask in masks)
            ).alias("expected"),
            *(line_dedup._min_rank("band", part) for part in range(4)),
        )
    )
    assert (
        keys.select("expected", line_dedup._band_key("band"))
        .where("band = expected")
        .count()
        == 300
    )
