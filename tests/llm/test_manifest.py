import pytest
from pyspark.sql.functions import expr, lit, reverse, translate

from sparecast.errors import ConfigurationError, NotStoredError
from sparecast.frames import create_local_df
from sparecast.llm import hash_tree
from sparecast.llm.manifest import Manifest, build_manifest, root_from_proof
from tests.builders import collect_sorted_tuples
from tests.llm import plain_versions as plain
from tests.llm.corpora import EDGE_CASE_TEXTS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def edited(row):
    """Return a copy of the row with a synthetic edit: each "a" in its text replaced by "b"."""
    return row | {"text": row["text"] and row["text"].replace("a", "b")}


def assert_matches_full_rebuild(spark, rows, block_levels=3):
    colliding_columns = dict.fromkeys(
        ["digest", "place", "tree", "position", "edited", "a.b"], lit("mine")
    )
    docs = (
        create_local_df(spark, rows, SCHEMA)
        .withColumns(colliding_columns)
        .repartition(3)
    )
    changes = {"text": translate("text", "a", "b")}
    actual = (
        build_manifest(docs, block_levels=block_levels)
        .versions(docs, changes)
        .toArrow()
        .to_pylist()
    )
    expected = plain.build_audit_proofs(
        [dict(zip(plain.FIELDS, row, strict=True)) for row in rows], edited
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_replace_leaf_copies_path_and_shares_other_nodes():
    digests = [plain.digest(str(i)) for i in range(700)]
    original = hash_tree.build_tree(digests, 3)
    path = hash_tree.replace_leaf(original, 3, 273, "changed")

    def get_node_ids(tree):
        return {id(tree)}.union(*map(get_node_ids, tree.children))

    assert (
        get_node_ids(path[-1]) - get_node_ids(original) == set(map(id, path))
        and len(path) == 4
    )
    assert path[-1] == hash_tree.build_tree(
        [*digests[:273], "changed", *digests[274:]], 3
    )
    assert original.digest == plain.levels(digests)[-1][0]


@pytest.mark.parametrize("block_levels", [1, 2, 3])
def test_proofs_and_versions_match_full_rebuild(spark, many_partitions, block_levels):
    sizes = {
        "hot": 257,
        "": 16,
        None: 17,
        "é": 2,
        "\uffff": 1,
        "\U0001d518": 33,
        **{f"s{n}": 1 for n in range(12)},
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 1009 - 9, source, "en", n, f"{'a' * (n % 3)} {n}")
        for n, source in enumerate(sources)
    ]
    assert_matches_full_rebuild(spark, rows, block_levels)


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    rows = [
        (7, "s", None, None, text)
        for text in [*EDGE_CASE_TEXTS, "-", "a long text " * 300_000]
    ]
    assert_matches_full_rebuild(
        spark, [*rows, (None, "s", "", 0, "a"), (None,) * 5, (None,) * 5]
    )


def test_single_row_root_equals_leaf_hash(spark):
    assert_matches_full_rebuild(spark, [(1, "s", "en", 1, "a")])


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(create_local_df(spark, [], SCHEMA))
    assert manifest.root is None and manifest.proofs().isEmpty()


def test_proof_is_valid_only_for_its_own_leaf(spark):
    manifest = build_manifest(
        create_local_df(
            spark, [(n, f"s{n % 2}", "en", 1, "a") for n in range(40)], SCHEMA
        )
    )
    roots = (
        manifest.proofs()
        .select(
            root_from_proof("leaf", "proof"), root_from_proof(reverse("leaf"), "proof")
        )
        .collect()
    )
    assert len(roots) == 40 and all(
        valid_root == manifest.root != forged_root for valid_root, forged_root in roots
    )


def test_saved_manifest_verifies_rows_and_detects_changes(spark, tmp_path):
    rows = [(n, "s", "en", 1, "a") for n in (1, 2, 3, 3)] + [
        (4, None, None, None, None),
        (None,) * 5,
    ]
    docs = create_local_df(spark, rows, SCHEMA).withColumns(
        {"digest": lit("mine"), "surplus": lit("mine")}
    )
    with pytest.raises(NotStoredError):
        Manifest.open(spark, str(tmp_path))
    built = build_manifest(docs)
    built.save(str(tmp_path))

    loaded = Manifest.open(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(
            loaded.proofs().select("root", root_from_proof("leaf", "proof"))
        )
        == [(built.root, built.root)] * 6
    )
    assert loaded.differences(docs).isEmpty()
    modified_rows = [
        rows[0],
        rows[2],
        (4, None, None, None, ""),
        (5, "s", "en", 1, "a"),
        rows[-1],
        rows[-1],
    ]
    assert collect_sorted_tuples(
        loaded.differences(create_local_df(spark, modified_rows, SCHEMA))
    ) == [
        (2, "removed", 1, 0),
        (3, "removed", 1, 0),
        (4, "edited", 1, 1),
        (5, "added", 0, 1),
        (None, "added", 0, 1),
    ]
    assert {row.change for row in loaded.differences(docs.limit(0)).collect()} == {
        "removed"
    }


ROWS = [
    (n, "hot" if n < 300 else None if n < 320 else "lone", "en", 1, f"a {n}")
    for n in range(321)
]


@pytest.fixture(scope="module")
def docs(spark):
    return create_local_df(spark, ROWS, SCHEMA).withColumns(
        dict.fromkeys(["digest", "edited"], lit("mine"))
    )


@pytest.fixture(scope="module")
def original(docs):
    return build_manifest(docs, block_levels=1)


class TestRevisions:
    CHANGES = "translate(text, 'a', 'b')"

    def rebuilt(self, edited_ids):
        rows = (dict(zip(plain.FIELDS, row, strict=True)) for row in ROWS)
        proofs = plain.build_audit_proofs(
            [edited(row) if row["doc_id"] in edited_ids else row for row in rows],
            lambda row: row,
        )
        return {
            row["doc_id"]: {
                name: value for name, value in row.items() if name != "copies"
            }
            for row in proofs
        }

    def proved(self, proofs):
        return {row["doc_id"]: row for row in proofs.toArrow().to_pylist()}

    def test_chained_revisions_match_full_rebuild_and_write_only_changed_blocks(
        self, spark, docs, original
    ):
        first = original.revised(
            docs.where("doc_id IN (0, 1, 299)"), {"text": expr(self.CHANGES)}
        )
        second = first.revised(
            docs.where("doc_id IN (1, 2, 305, 320)"), {"text": expr(self.CHANGES)}
        )
        assert self.proved(second.proofs()) == self.rebuilt({0, 1, 2, 299, 305, 320})
        assert self.proved(first.proofs()) == self.rebuilt({0, 1, 299})
        new_files = set(first.leaves.inputFiles()) - set(original.leaves.inputFiles())
        assert (
            spark.read.schema("digest string").parquet(*new_files).dropna().count()
            == 16 + 12
        )

    def test_empty_revision_keeps_root_and_key_or_unknown_columns_are_rejected(
        self, docs, original
    ):
        assert original.revised(docs.limit(0), {"text": lit("")}).root == original.root
        for column in ("doc_id", "source", "no_field"):
            with pytest.raises(ConfigurationError):
                original.revised(docs, {column: lit(1)})

    def test_proofs_for_selected_rows_match_full_rebuild(self, spark, original):
        selected_ids = create_local_df(
            spark, [(17,), (17,), (320,), (999,), (None,)], "doc_id long"
        )
        proofs = original.proofs(selected_ids)
        all_proofs = self.rebuilt(set())
        assert proofs.count() == 2 and self.proved(proofs) == {
            n: all_proofs[n] for n in (17, 320)
        }
