"""Remove exact and near-duplicate lines across a corpus.

Two lines share an edge if their character shingle sets meet the similarity threshold. In each connected component,
the first line by document ID and line number is kept. Candidate pairs come from MinHash LSH with 12 bands of 4 rows,
giving 99.8% recall at a similarity of 0.8 and 99.99% at 0.85. Every edge is verified against the full shingle sets.

Lines and shingles are identified by 64-bit hashes. Characters are UTF-16 units, which Spark can slice in constant time.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from sparecast.errors import ConfigurationError
from sparecast.llm import line_kernels
from sparecast.llm.linking import cluster_by_similarity
from sparecast.llm.storage import materialize_lookup, session_setting, materialize_table
from sparecast.llm.texts import unique_column_name

# Shingles are binned by hash, and each band is computed from one bin. At least one bin is as similar as the full
# lines or more so, which preserves recall while each shingle updates only a quarter of the MinHash values.
_BINS = 4
_BANDS = ("band_0", "band_1", "band_2")
_ROWS_PER_BAND = 4
_PART_SHIFT = 64 - (_ROWS_PER_BAND - 1).bit_length()
_TRIM_CHARS = " \t\r"
_ENCODING, _BYTES_PER_CHAR = "UTF-16LE", 2
_POSITION_COLUMNS = ("doc_id", "document", "line_no")
_FIRST_OCCURRENCE_EXPR = f"min(struct({', '.join(_POSITION_COLUMNS)})) AS first"
# The aggregation does one group lookup per shingle. This is fastest when all of a task's groups fit in the
# array-backed hash map (about 80 MB).
_MINHASH_SPARK_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
}


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    use_numpy: bool = False,
) -> DataFrame:
    """Remove lines from `text` that duplicate an earlier line in the corpus, and add `n_lines` and `n_removed`.

    Comparison ignores leading and trailing whitespace. Blank lines are preserved as formatting and are not counted.
    Lines shorter than a shingle match only exact duplicates. Null text stays null, and a null `doc_id` sorts first.
    Rows are deduplicated on `doc_id` and `text`. Other columns are preserved unless their names collide with an
    output column.

    Runs entirely in the JVM by default. `use_numpy` moves signature computation and verification to Python workers,
    which saves about a third of the CPU time.
    """
    if shingle_chars < 1:
        raise ConfigurationError("A shingle needs at least one character")
    width = shingle_chars * _BYTES_PER_CHAR
    lines = _explode_lines(docs)
    buckets, positions = (
        _compute_lsh_buckets_numpy(lines, shingle_chars)
        if use_numpy
        else _compute_lsh_buckets(lines, width)
    )
    forest = cluster_by_similarity(
        buckets,
        lambda nodes: _distinct_lines(lines).join(nodes, "node", "left_semi"),
        partial(_shingles, width=width),
        threshold,
        partial(line_kernels.jaccard, chars=shingle_chars) if use_numpy else None,
    )
    return _rebuild_documents(docs, _first_occurrences(positions, forest))


def _document_key() -> Column:
    return xxhash64("doc_id", "text", isnull("text"))


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, because trimming decodes the whole line."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _shingle_starts(content: Column, width: int) -> Column:
    return sequence(
        lit(1), greatest(length(content) - width + 1, lit(1)), lit(_BYTES_PER_CHAR)
    )


def _hash_shingle(content: Column, start: Column, width: int) -> Column:
    return xxhash64(substring(content, start, width))


def _shingles(content: Column, width: int) -> Column:
    """Return the shingle hashes. Binding `content` to a lambda variable avoids copying the binary column per shingle."""
    return transform(
        array(content),
        lambda line: transform(
            _shingle_starts(line, width), lambda pos: _hash_shingle(line, pos, width)
        ),
    )[0]


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select("doc_id", "text", _document_key().alias("document"))
    lines = keyed_docs.select(
        "doc_id", "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return (
        lines.withColumn("line", _trim_line(col("line")))
        .where("line <> ''")
        .withColumn("node", xxhash64("line"))
    )


def _distinct_lines(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per distinct line. Partial aggregation collapses frequent lines before the shuffle."""
    return lines.groupBy("node").agg(
        encode(first("line"), _ENCODING).alias("content"), *extra_aggs
    )


def _compute_lsh_buckets(lines: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return each distinct line's LSH buckets (one per band of each non-empty bin) and its first position.

    Contents are already partitioned by node, so shingles are built and aggregated in generated code without a shuffle.
    The position is carried on each line's first shingle to avoid a second scan of the text.
    """
    contents = _distinct_lines(lines, expr(_FIRST_OCCURRENCE_EXPR)).select(
        "node", "content", "first.*"
    )
    starts = contents.withColumn(
        "start", explode(_shingle_starts(col("content"), width))
    )
    shingles = starts.withColumn(
        "shingle", _hash_shingle(col("content"), col("start"), width)
    )
    ranked = shingles.withColumns(
        {name: _rank(band) for band, name in enumerate(_BANDS)}
    )
    bins = ranked.groupBy("node", expr(f"shingle & {_BINS - 1} AS bin")).agg(
        *(
            _min_rank(band, prefix)
            for band in _BANDS
            for prefix in range(_ROWS_PER_BAND)
        ),
        *(
            expr(f"min({name}) FILTER (WHERE start = 1) AS {name}")
            for name in _POSITION_COLUMNS
        ),
    )
    with ExitStack() as stack:
        for name, value in _MINHASH_SPARK_CONF.items():
            stack.enter_context(session_setting(lines.sparkSession, name, value))
        signatures = materialize_table(
            bins.select("node", *map(_band_key, _BANDS), *_POSITION_COLUMNS)
        )
    positions = signatures.where("line_no IS NOT NULL").select(
        "node", *_POSITION_COLUMNS
    )
    return signatures.select("node", explode(array(*_BANDS)).alias("bucket")), positions


def _compute_lsh_buckets_numpy(
    lines: DataFrame, chars: int
) -> tuple[DataFrame, DataFrame]:
    """NumPy version of `_compute_lsh_buckets`. Hashes duplicate lines too, which is cheaper than shuffling their text."""
    keys = line_kernels.band_keys(
        encode("line", _ENCODING), chars, _BINS * len(_BANDS), _ROWS_PER_BAND
    )
    deduped = (
        lines.withColumn("keys", keys)
        .groupBy("node")
        .agg(expr(_FIRST_OCCURRENCE_EXPR), first("keys").alias("keys"))
    )
    signatures = materialize_table(deduped)
    return signatures.select(
        "node", explode("keys").alias("bucket")
    ), signatures.select("node", "first.*")


def _rank(band: int) -> Column:
    """Rotate the shingle hash so that each band ranks shingles by a different bit range."""
    rotation = band * (64 // len(_BANDS))
    return shiftleft("shingle", rotation).bitwiseOR(
        shiftrightunsigned("shingle", 64 - rotation)
    )


def _min_rank(band: str, prefix: int) -> Column:
    """Return the minimum rank whose top bits equal `prefix`, so each shingle updates only one minimum per band."""
    return expr(
        f"min({band}) FILTER (WHERE shiftrightunsigned({band}, {_PART_SHIFT}) = {prefix}) AS {band}_{prefix}"
    )


def _band_key(band: str) -> Column:
    """Hash a band's MinHash values. Each band row flips different top bits, preserving the order within each prefix."""
    min_ranks = [col(f"{band}_{prefix}") for prefix in range(_ROWS_PER_BAND)]
    masks = range(-(2**63), 2**63, 2**_PART_SHIFT)
    return xxhash64(
        *(least(*(rank.bitwiseXOR(lit(mask)) for rank in min_ranks)) for mask in masks)
    ).alias(band)


def _first_occurrences(positions: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the first position in each cluster. Most lines are singletons and skip the aggregation."""
    node_roots = materialize_lookup(
        forest.unionByName(forest.selectExpr("root AS node", "root").distinct())
    )
    earliest = (
        positions.join(node_roots, "node")
        .groupBy("root")
        .agg(expr(_FIRST_OCCURRENCE_EXPR))
    )
    return (
        positions.join(node_roots, "node", "left_anti")
        .select(*_POSITION_COLUMNS)
        .unionByName(earliest.select("first.*"))
    )


def _rebuild_documents(docs: DataFrame, retained_positions: DataFrame) -> DataFrame:
    key_col, kept_col, lines_col, blank_col = (
        unique_column_name(docs, name)
        for name in ("document", "kept", "lines", "blank")
    )
    # Repartition first: a document's lines are spread across tasks, so partial aggregation would build one-element lists.
    repartitioned = retained_positions.repartition("document")
    line_numbers = repartitioned.groupBy(col("document").alias(key_col)).agg(
        collect_list("line_no").alias(kept_col)
    )
    joined = (
        docs.withColumn(key_col, _document_key())
        .dropDuplicates([key_col])
        .join(line_numbers.hint("merge"), key_col, "left")
        .withColumns(
            {
                kept_col: coalesce(kept_col, array()),
                lines_col: split(coalesce("text", lit("")), "\n"),
            }
        )
        .withColumn(
            blank_col,
            array_compact(
                transform(lines_col, lambda line, i: when(_trim_line(line) == "", i))
            ),
        )
    )
    output_lines = transform(
        sort_array(concat(kept_col, blank_col)), lambda i: col(lines_col)[i]
    )
    n_lines = size(lines_col) - size(blank_col)
    return joined.withColumns(
        {
            "text": when(isnotnull("text"), array_join(output_lines, "\n")),
            "n_lines": n_lines,
            "n_removed": n_lines - size(kept_col),
        }
    ).drop(key_col, kept_col, lines_col, blank_col)
