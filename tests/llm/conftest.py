"""Fixtures for the BPE vocabulary and for sample tables extended with edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sparecast.llm.vocabulary import read_ranks
from tests.llm.corpora import EDGE_CASE_TEXTS

# Synthetic test data, like `EDGE_CASE_TEXTS`.
_LICENSE_NOTICES = [
    "CC BY",
    "cc-by cc_by\ncc cc by by",
    "ALL, rights... (reserved)",
    "small rights reserved; écc by; cc byé",
]
_EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/a?b=/c#d",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:8080/en/",
    "http://example.com?next=http://net/es/",
    "http://net/es/",
    "http://ÉCOLE.net/fr/é#x",
    "ftp://user@10.0.0.1/",
    "http://intranet\n/a\nb",
]


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    extra_rows = {
        "documents": [
            {"doc_id": -1 - index, "text": text}
            for index, text in enumerate([*EDGE_CASE_TEXTS, *_LICENSE_NOTICES])
        ],
        "pages": [
            {"page_id": -1 - index, "url": url}
            for index, url in enumerate(_EDGE_CASE_URLS)
        ],
        "embeddings": [{"vec_id": -20}, {"vec_id": -40, "embedding": []}],
        "benchmark": [{"item_id": -1}, {"item_id": -2, "text": ""}],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
