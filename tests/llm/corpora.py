"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from importlib.resources import files
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sparecast.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n \x0b\x0c",
    "\n\n",
    "a",
    "12 + 34 = 46!",
    "It's THEY'RE  we'll\tI'd\r\nÉcole İstanbul STRAßE",
    "中文没有空格，但是有标点。 👩‍👩‍👧 \U0001d518\U0001d52b e\u0301",
    "nul\x00 unit\x1f next\x85line no\xa0break\u2028 <|endoftext|>",
    "same text twice",
    "same text twice",
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(num_partitions)


def build_dirty_documents(
    spark: SparkSession, text: str, *conflicting_columns: str
) -> DataFrame:
    """Build documents with `text` in a duplicated row and a null-id row, plus a row with null id and text.

    Each of `conflicting_columns`, and a dotted column `a.b`, is added with the value 'mine'.
    """
    df = create_local_df(
        spark,
        [(1, text), (1, text), (None, text), (None, None)],
        "doc_id long, text string",
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*conflicting_columns, "a.b"))
    )


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` of its words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def find_connected_components(
    multisets: Mapping[Hashable, Counter], threshold: float
) -> dict:
    """Link multisets whose Jaccard similarity reaches `threshold`, and map each key to its component's smallest key."""
    labels = {key: key for key in multisets}
    for left, right in combinations(multisets, 2):
        intersection_size = (multisets[left] & multisets[right]).total()
        union_size = (multisets[left] | multisets[right]).total()
        if union_size and intersection_size / union_size >= threshold:
            low, high = sorted([labels[left], labels[right]])
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(name: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run the named SQL file from the `sparecast.llm` package in DuckDB."""
    with duckdb.connect() as connection:
        tables = {
            table: pq.read_table(f"{data_dir}/{table}.parquet")
            for table in ("documents", "pages")
        }
        for table, rows in (tables | extra_tables).items():
            connection.register(table, rows)
        return pa.table(
            connection.sql(files("sparecast.llm").joinpath(f"{name}.sql").read_text())
        )
