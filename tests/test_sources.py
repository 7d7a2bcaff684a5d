import codecs
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from sparecast.errors import (
    ConfigurationError,
    KeyViolationError,
    NotStoredError,
    SchemaError,
)
from sparecast.frames import create_local_df
from sparecast.scratch import shared_folder
from sparecast.sources import tables
from sparecast.sources.delimited import read_delimited, write_delimited
from sparecast.sources.erp import ErpSource
from sparecast.sources.tables import StoredTable
from tests.builders import build_arrow_table, collect_sorted_tuples, write_tables

JUNE, JULY = date(2026, 6, 30), date(2026, 7, 31)

# Synthetic strings covering edge cases for delimited file readers and writers.
EDGE_CASE_TEXTS = [
    *(
        "007",
        "1E5",
        "ñ",
        "a;b",
        '"',
        '""',
        '"quoted"',
        'in "side',
        "\\",
        '\\"',
        'end\\";',
        " pad ",
        " ",
        "\t",
        "#note",
    ),
    *(
        "null",
        "NaN",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "end\r",
        "nul\0byte",
        "\0",
        "code",
        "x" * 100_000,
    ),
    *(
        "\N{BYTE ORDER MARK}",
        "\N{BYTE ORDER MARK}code",
        ' "a" ',
        "\x1a",
        "\N{LINE SEPARATOR}",
    ),
]


def inject_failure(df):
    """Add a filter that makes the Spark job fail when the DataFrame is evaluated."""
    return df.repartition(2).where("assert_true(rand() < 0, 'lost') IS NULL")


def items(spark, *rows):
    return create_local_df(spark, rows, "item_id string, qty int")


def test_delimited_round_trip_preserves_edge_case_text(spark, tmp_path):
    rows = [
        (text, JULY, Decimal("-12345678901234.0001"), text) for text in EDGE_CASE_TEXTS
    ] + [("last", None, None, None)]
    source_df = create_local_df(
        spark, rows, "code string, day date, price decimal(18,4), note string"
    )
    write_delimited(source_df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        read_delimited(spark, str(tmp_path / "out"), source_df.schema)
    ) == collect_sorted_tuples(source_df)


def test_part_files_have_bom_and_header_and_are_globally_sorted(
    spark, many_partitions, tmp_path
):
    write_delimited(
        spark.range(90).selectExpr("90 - id AS n", "'' AS empty"),
        str(tmp_path / "out"),
        order_by=["n"],
    )
    contents = [file.read_bytes() for file in sorted((tmp_path / "out").glob("*.csv"))]
    assert len(contents) > 1
    assert all(
        content.startswith(codecs.BOM_UTF8 + b"n;empty\n") for content in contents
    )
    assert [line for content in contents for line in content.splitlines()[1:]] == [
        b"%d;" % n for n in range(1, 91)
    ]


@pytest.mark.parametrize("start", [b"", codecs.BOM_UTF8])
def test_reads_spreadsheet_csv_with_or_without_bom(spark, tmp_path, start):
    (tmp_path / "in.csv").write_bytes(
        start + 'code;note\r\n007;añil\r\n7;""\r\n'.encode()
    )
    assert collect_sorted_tuples(
        read_delimited(spark, str(tmp_path), "code string, note string")
    ) == [("007", "añil"), ("7", None)]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_delimited(spark, str(tmp_path), "note string, code string").collect()


def test_parameter_csv_overrides_parquet_table(spark, tmp_path):
    erp = ErpSource(spark, write_tables(tmp_path))
    (tmp_path / "brand_params.csv").write_text(
        "brand;stocked;target_months\nACME;TRUE;2,5\nOTHER;;\n"
    )
    assert collect_sorted_tuples(erp.table("brand_params")) == [
        (1, "ACME", True, "2,5"),
        (2, "OTHER", None, None),
    ]


def test_input_missing_required_column_is_rejected(spark, tmp_path):
    erp = ErpSource(spark, write_tables(tmp_path))
    pq.write_table(
        build_arrow_table("erp_lines", []).drop_columns("qty"),
        tmp_path / "erp_lines.parquet",
    )
    erp.require("articles")
    with pytest.raises(SchemaError, match="erp_lines.qty"):
        erp.require("articles", "erp_lines")


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path / "table"))
        table.upsert(items(spark, ("a", 1), ("b", 2)), ["item_id"])
        return table

    def test_upsert_overwrites_with_nulls_keeps_unmatched_rows_and_is_idempotent(
        self, spark, table
    ):
        for _ in range(2):
            table.upsert(items(spark, ("b", None), ("c", 3)), ["item_id"])
            assert collect_sorted_tuples(table.read()) == [
                ("a", 1),
                ("b", None),
                ("c", 3),
            ]

    @pytest.mark.parametrize("rows", [[("c", 1), ("c", 1)], [(None, 1)]])
    def test_upsert_rejects_entire_batch_on_duplicate_or_null_key(
        self, spark, table, rows
    ):
        with pytest.raises(KeyViolationError):
            table.upsert(items(spark, ("a", 9), *rows), ["item_id"])
        assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]

    @pytest.mark.parametrize(
        "columns", [["item_id"], ["*", "1 AS more"], ["item_id", "string(qty) AS qty"]]
    )
    def test_upsert_rejects_schema_mismatch(self, spark, table, columns):
        with pytest.raises(SchemaError):
            table.upsert(items(spark, ("a", 9)).selectExpr(*columns), ["item_id"])

    def test_allow_new_columns_enables_schema_evolution(self, spark, table):
        table.upsert(
            items(spark, ("a", 9)).selectExpr("*", "5 AS qty_2027"),
            ["item_id"],
            allow_new_columns=True,
        )
        assert collect_sorted_tuples(table.read()) == [("a", 9, 5), ("b", 2, None)]

    def test_writes_are_atomic_and_readers_are_isolated(self, spark, table):
        original_df = table.read()
        with pytest.raises(Exception, match="lost"):
            table.append(inject_failure(items(spark, ("c", 3))))
        assert table.read().count() == 2
        table.replace(items(spark, ("c", 3)))
        assert (table.read().count(), original_df.count()) == (1, 2)

    def test_compaction_preserves_rows_and_metadata(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path))
        table.append(items(spark, ("a", 1), ("b", 2)))
        table.append(items(spark, ("c", 3)), {"batch": 7})
        table.compact()
        assert (
            table.read().count(),
            len(table.read().inputFiles()),
            table.notes(),
        ) == (3, 1, {"batch": 7})

    def test_single_row_upsert_is_atomic_and_rewrites_one_file(
        self, spark, tmp_path, monkeypatch
    ):
        table = StoredTable(spark, str(tmp_path))
        qty_by_item = {f"i{n}": n for n in range(300)}
        table.upsert(items(spark, *qty_by_item.items()), ["item_id"])
        table.compact()
        files_before = set(table.read().inputFiles())
        with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
            patched.setattr(tables, "commit_version", Mock(side_effect=OSError("lost")))
            table.upsert(items(spark, ("i7", -1)), ["item_id"])
        assert (
            set(table.read().inputFiles()) == files_before
            and dict(collect_sorted_tuples(table.read())) == qty_by_item
        )

        table.upsert(items(spark, ("i7", -1)), ["item_id"])
        files_after = set(table.read().inputFiles())
        assert (
            len(files_before),
            len(files_before - files_after),
            len(files_after - files_before),
        ) == (16, 1, 1)
        assert dict(collect_sorted_tuples(table.read())) == qty_by_item | {"i7": -1}

    def test_table_growth_adds_hash_buckets_without_duplicating_keys(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(tables, "_ROWS_PER_KEY_PART", 20)
        qty_by_item = {"a": 9} | {f"i{n}": n for n in range(400)}
        table.upsert(items(spark, *qty_by_item.items()), ["item_id"])
        assert len(table.read().inputFiles()) == 32
        assert collect_sorted_tuples(table.read()) == sorted(
            (qty_by_item | {"b": 2}).items()
        )

    def test_upsert_rewrites_only_affected_month_partitions(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), month_column="month")
        schema = "item_id string, month date, qty int"
        key_columns = ["item_id", "month"]
        table.upsert(
            create_local_df(
                spark, [("a", JUNE, 1), ("a", JULY, 2), ("b", JULY, 3)], schema
            ),
            key_columns,
        )
        table.upsert(create_local_df(spark, [("a", JULY, 9)], schema), key_columns)
        table.upsert(create_local_df(spark, [], schema), key_columns)
        assert collect_sorted_tuples(table.read()) == [
            ("a", JUNE, 1),
            ("a", JULY, 9),
            ("b", JULY, 3),
        ]
        assert {Path(file).parts[-3:-1] for file in table.read().inputFiles()} == {
            ("v00000001", "period=2026-06"),
            ("v00000002", "period=2026-07"),
        }


class TestSnapshots:
    def test_save_overwrites_only_matching_run_date(self, spark, store):
        for run_date, qty in [(JUNE, 1), (JULY, 2), (JUNE, 3)]:
            store.save("stage", run_date, rows=items(spark, ("a", qty)))
        actual = [
            collect_sorted_tuples(store.load("stage", day).table("rows"))
            for day in store.run_dates("stage")
        ]
        assert actual == [[("a", 3)], [("a", 2)]]
        assert all(
            "stage/run_date=2026-07-31" in file
            for file in store.load("stage", JULY).table("rows").inputFiles()
        )

    def test_partially_written_snapshot_is_not_visible(self, spark, store):
        df = items(spark, ("a", 1))
        with pytest.raises(Exception, match="lost"):
            store.save("stage", JULY, complete=df, broken=inject_failure(df))
        assert store.run_dates("stage") == []
        with pytest.raises(NotStoredError, match="no finished output for 2026-07-31"):
            store.load("stage", JULY)

    def test_loading_raises_on_missing_table_or_column(self, spark, store):
        snapshot = store.save("stage", JULY, rows=items(spark))
        with pytest.raises(SchemaError, match="rows.cluster"):
            snapshot.table("rows", required=["item_id", "cluster"])
        with pytest.raises(NotStoredError, match="no table 'other'"):
            snapshot.table("other")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_spark_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
