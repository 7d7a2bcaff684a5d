"""Merkle manifest for a table: a root digest, per-row inclusion proofs, and a tree version for each edit.

Each `source` has its own tree, whose leaves are its rows ordered by `doc_id`. Each group of 16 consecutive nodes is
hashed with SHA-256 over their hex digests until one node remains. The per-source subroots, sorted by source (null
first, then in byte order), are hashed the same way to produce the root.

Trees are partitioned into aligned blocks a few levels high, whose roots are the leaves of the next tier. A task holds
at most one block at a time, regardless of source size. Sibling digests are then propagated down until each leaf block
has its proof path to the root. An edit uses path copying within its block and continues along that proof path, so new
versions of the upper nodes, which all edits share, are computed independently across the cluster and never collected.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    nvl,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparecast.errors import ConfigurationError, NotStoredError
from sparecast.functions.sql import quoted
from sparecast.guards import require_columns
from sparecast.llm import hash_tree
from sparecast.llm.hash_tree import FAN_OUT, Node, ProofStep
from sparecast.llm.storage import materialize_lookup, materialize_table
from sparecast.operators.ranking import rank_globally
from sparecast.sources.folders import Folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_ROWS_PER_BATCH = 512
_SUMMARY_FILE = "_summary.json"
_TABLES = ("leaves", "block_roots", "paths")
_BLOCK_KEY = ["tree", "block"]


@dataclass(frozen=True)
class Manifest:
    """A table's materialized Merkle tree. `root` is None if the table is empty.

    `leaves` holds each row's `doc_id`, `digest` and tree position, `block_roots` holds the digest of each leaf block,
    and `paths` holds the proof steps from each block to the root in its `above` column.
    """

    root: str | None
    fields: Sequence[str]
    block_size: int
    leaves: DataFrame
    block_roots: DataFrame
    paths: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Manifest:
        """Load the manifest that `save` wrote to `location`."""
        if not (summary := Folder(spark, location).read_text(_SUMMARY_FILE)):
            raise NotStoredError(f"{location} holds no complete manifest")
        return cls(
            **json.loads(summary),
            **{name: spark.read.parquet(f"{location}/{name}") for name in _TABLES},
        )

    def save(self, location: str) -> None:
        """Write the manifest to a new `location`. The root is written last, so a partial write cannot be opened."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{location}/{name}")
        summary = {
            "root": self.root,
            "fields": self.fields,
            "block_size": self.block_size,
        }
        Folder(self.leaves.sparkSession, location).write_text(
            _SUMMARY_FILE, json.dumps(summary)
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Compare `docs` with the manifest and return one row per mismatched `doc_id`, or no rows if they match.

        `missing` counts the id's rows found only in the manifest, and `unexpected` those found only in `docs`. `change`
        is 'removed' if rows are only missing, 'added' if they are only unexpected, and 'edited' otherwise. Duplicate
        rows are counted individually, null ids form one group, and columns outside `fields` are ignored. Only digests
        are shuffled.
        """
        require_columns(docs, ["doc_id", *self.fields], "documents")
        digest = leaf_digest([col(quoted(name)) for name in self.fields])
        actual_digests = docs.select(
            col("doc_id").cast("long"), digest.alias("digest"), lit(1).alias("surplus")
        )
        change_expr = "CASE WHEN unexpected = 0 THEN 'removed' WHEN missing = 0 THEN 'added' ELSE 'edited' END AS change"
        return (
            actual_digests.unionByName(
                self.leaves.selectExpr("doc_id", "digest", "-1 AS surplus")
            )
            .groupBy("doc_id", "digest")
            .agg(F.sum("surplus").alias("surplus"))
            .where("surplus <> 0")
            .groupBy("doc_id")
            .agg(
                expr("sum(greatest(-surplus, 0)) AS missing"),
                expr("sum(greatest(surplus, 0)) AS unexpected"),
            )
            .selectExpr("doc_id", change_expr, "missing", "unexpected")
        )

    def proofs(self, requested_ids: DataFrame | None = None) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and inclusion `proof` for use with `root_from_proof`.

        If `requested_ids` is given, only rows matching its `doc_id` column are returned, and only their blocks are
        hashed. Null, unknown and duplicate ids in it are ignored.
        """
        leaves = self.leaves.withColumn("edited", lit(None).cast("string"))
        if requested_ids is None:
            return self._audit(leaves).drop("copies")
        ids = materialize_lookup(requested_ids.select(col("doc_id").cast("long")))
        leaves = leaves.select("*", _block_number(self.block_size))
        blocks = materialize_lookup(
            leaves.join(ids, "doc_id", "left_semi").select(_BLOCK_KEY).distinct()
        )
        return (
            self._audit(leaves.join(blocks, _BLOCK_KEY, "left_semi"))
            .drop("copies")
            .join(ids, "doc_id", "left_semi")
        )

    def versions(self, docs: DataFrame, changes: Mapping[str, Column]) -> DataFrame:
        """Compute one tree version per row of `docs`, with `changes` applied to that row's fields only.

        Returns the `proofs` of all rows plus `copies`, the digests of the version's new nodes from leaf to root. All
        other nodes, including the siblings in the proof, are shared with the original tree. A row keeps its position
        even if its id or source changes. `copies` is empty for rows that are unchanged or not in `docs`, and rows of
        `docs` that are not in the manifest are ignored. Identical rows get the same edit.
        """
        return self._audit(
            self.leaves.join(self._edits(docs, changes), "digest", "left")
        )

    def revised(self, docs: DataFrame, changes: Mapping[str, Column]) -> Manifest:
        """Return a new manifest with `changes` applied to all of `docs`, e.g. for a redaction. This one stays valid.

        Only blocks containing an edited row are rehashed and rewritten; the rest are shared, and no other text is read.
        If ids are unique, the root matches that of a full rebuild from the edited table. Rows of `docs` that are not in
        the manifest are ignored. Ids and sources cannot be changed because they determine a row's position. Each
        revision extends the lineage of earlier ones, so use `save` and `open` to truncate a long chain.
        """
        if invalid_fields := sorted(
            set(changes) - (set(self.fields) - {"doc_id", "source"})
        ):
            raise ConfigurationError(f"A revision cannot change {invalid_fields}")
        leaves = self.leaves.select("*", _block_number(self.block_size))
        leaves_with_edits = leaves.join(self._edits(docs, changes), "digest", "left")
        changed_blocks = materialize_lookup(
            leaves_with_edits.where("edited IS NOT NULL").select(_BLOCK_KEY).distinct()
        )
        rewritten_leaves = materialize_table(
            leaves_with_edits.join(changed_blocks, _BLOCK_KEY, "left_semi")
            .withColumn("digest", nvl("edited", "digest"))
            .drop("edited")
        )
        leaves = (
            leaves.join(changed_blocks, _BLOCK_KEY, "left_anti")
            .unionByName(rewritten_leaves)
            .drop("block")
        )
        unchanged_roots = self.block_roots.join(
            changed_blocks.toDF("tree", "position"), ["tree", "position"], "left_anti"
        )
        block_roots = materialize_table(
            unchanged_roots.unionByName(
                _compute_block_roots(rewritten_leaves, self.block_size)
            )
        )
        return _finalize_manifest(leaves, block_roots, self.fields, self.block_size)

    def _edits(self, docs: DataFrame, changes: Mapping[str, Column]) -> DataFrame:
        """Return the original `digest` and the `edited` digest of each distinct row that `changes` modifies."""
        old_digest = leaf_digest([col(quoted(name)) for name in self.fields])
        new_digest = leaf_digest(
            [changes.get(name, col(quoted(name))) for name in self.fields]
        )
        return materialize_table(
            docs.groupBy(old_digest.alias("digest"))
            .agg(F.min(new_digest).alias("edited"))
            .where("edited <> digest")
        )

    def _audit(self, leaves: DataFrame) -> DataFrame:
        blocks = _group_into_blocks(leaves, self.block_size, "doc_id", "edited").join(
            self.paths, _BLOCK_KEY
        )
        schema = f"doc_id long, leaf string, subroot string, proof {_PROOF_SCHEMA}, copies array<string>"
        audit_rows = _flat_map_blocks(blocks, self.block_size, _emit_audit_rows, schema)
        root = lit(self.root).cast("string").alias("root")
        return audit_rows.select("doc_id", "leaf", "subroot", root, "proof", "copies")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, block_levels: int = 3
) -> Manifest:
    """Build a Merkle manifest over the `fields` of all rows. `block_levels` does not affect any digest.

    Null and empty strings hash differently, and texts are never truncated. Null ids sort first, ties on id are broken
    by digest, and each duplicate row gets its own leaf. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "source", *fields], "documents")
    if block_levels < 1:
        raise ConfigurationError("A block needs at least one level")
    block_size = FAN_OUT**block_levels
    digest = leaf_digest([col(quoted(name)) for name in fields])
    hashed_docs = materialize_table(
        docs.select("source", col("doc_id").cast("long"), digest.alias("digest"))
    )
    leaves = materialize_table(_assign_leaf_positions(hashed_docs))
    return _finalize_manifest(
        leaves,
        materialize_table(_compute_block_roots(leaves, block_size)),
        fields,
        block_size,
    )


def _finalize_manifest(
    leaves: DataFrame, block_roots: DataFrame, fields: Sequence[str], block_size: int
) -> Manifest:
    """Hash the leaf block roots up to the manifest root, then propagate proof paths back down to each block."""
    source_tiers = _build_tiers(block_roots, block_size)
    subroots = source_tiers[-1].selectExpr("tree AS source_tree", "digest")
    num_sources = subroots.count()
    top_leaves = materialize_table(
        rank_globally(subroots, ["source_tree"]).selectExpr(
            "source_tree",
            "digest",
            "0L AS tree",
            "place - 1 AS position",
            f"{num_sources}L AS width",
        )
    )
    top_tiers = _build_tiers(top_leaves, block_size)
    root = top_tiers[-1].first()

    root_path = top_tiers[-1].selectExpr(
        "tree",
        "position",
        "digest AS subroot",
        f"CAST(array() AS {_PROOF_SCHEMA}) AS above",
    )
    subroot_paths = top_leaves.join(
        _propagate_paths(root_path, top_tiers[:-1], block_size), ["tree", "position"]
    ).selectExpr("source_tree AS tree", "0L AS position", "digest AS subroot", "above")
    paths = materialize_table(
        _propagate_paths(
            subroot_paths, source_tiers[:-1], block_size
        ).withColumnRenamed("position", "block")
    )
    return Manifest(
        root.digest if root else None,
        tuple(fields),
        block_size,
        leaves,
        block_roots,
        paths,
    )


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of the values, each encoded as `<byte length>:<value>`, or as `-` if null."""
    texts = [value.cast("string") for value in values]
    length_prefixed = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*length_prefixed), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, so a row can be verified without the rest of the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.left, digest, step.right), 256),
    )


def _assign_leaf_positions(hashed_docs: DataFrame) -> DataFrame:
    """Assign each leaf a `position` in a `tree` of `width` leaves. Tree ids increase in source order."""
    ranked = rank_globally(hashed_docs, ["source", "doc_id", "digest"])
    trees = ranked.groupBy(col("source").alias("name")).agg(
        F.min("place").alias("tree"), count("*").alias("width")
    )
    return ranked.join(
        materialize_lookup(trees), col("source").eqNullSafe(col("name"))
    ).selectExpr("tree", "place - tree AS position", "width", "digest", "doc_id")


def _build_tiers(nodes: DataFrame, block_size: int) -> list[DataFrame]:
    """Return `nodes` followed by successive tiers of block roots, ending with one node per tree."""
    tiers = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        tiers.append(materialize_table(_compute_block_roots(tiers[-1], block_size)))
        max_width = -(-max_width // block_size)
    return tiers


def _compute_block_roots(nodes: DataFrame, block_size: int) -> DataFrame:
    schema = "tree long, position long, width long, digest string"
    return _flat_map_blocks(
        _group_into_blocks(nodes, block_size), block_size, _emit_block_root, schema
    )


def _propagate_paths(
    paths: DataFrame, tiers: Sequence[DataFrame], block_size: int
) -> DataFrame:
    """Extend the proof paths (`above`) of the last tier's block roots down to the nodes of the first tier."""
    for nodes in reversed(tiers):
        blocks = _group_into_blocks(nodes, block_size).join(
            paths.withColumnRenamed("position", "block"), _BLOCK_KEY
        )
        schema = f"tree long, position long, subroot string, above {_PROOF_SCHEMA}"
        paths = _flat_map_blocks(blocks, block_size, _emit_member_paths, schema)
    return paths


def _block_number(block_size: int) -> Column:
    return expr(f"position div {block_size} AS block")


def _group_into_blocks(
    nodes: DataFrame, block_size: int, *extra_columns: str
) -> DataFrame:
    members = sort_array(collect_list(struct("position", "digest", *extra_columns)))
    return nodes.groupBy("tree", _block_number(block_size), "width").agg(
        members.alias("members")
    )


@dataclass(frozen=True)
class _Block:
    """A row from `_group_into_blocks`, optionally with the block's proof path to the root."""

    size: int
    tree: int
    block: int
    width: int
    members: list[dict]
    subroot: str | None = None
    above: Sequence[dict] = ()

    @property
    def height(self) -> int:
        """The subtree height, which is the same for all blocks in a tier, even a nearly empty last block."""
        return next(
            height
            for height in range(self.size)
            if FAN_OUT**height >= min(self.width, self.size)
        )

    def grown(self) -> Node:
        return hash_tree.build_tree(
            [member["digest"] for member in self.members], self.height
        )

    def with_proofs(self, root: Node) -> Iterator[tuple[dict, tuple[ProofStep, ...]]]:
        return zip(
            self.members,
            hash_tree.proofs(root, tuple(ProofStep(**step) for step in self.above)),
            strict=True,
        )


def _emit_block_root(block: _Block) -> Iterator[tuple]:
    yield block.tree, block.block, -(-block.width // block.size), block.grown().digest


def _emit_member_paths(block: _Block) -> Iterator[tuple]:
    for member, proof in block.with_proofs(block.grown()):
        yield block.tree, member["position"], block.subroot, proof


def _emit_audit_rows(block: _Block) -> Iterator[tuple]:
    original_root = block.grown()
    height = block.height
    for leaf_index, (member, proof) in enumerate(block.with_proofs(original_root)):
        new_digests = []
        if member["edited"]:
            new_digests = [
                node.digest
                for node in hash_tree.replace_leaf(
                    original_root, height, leaf_index, member["edited"]
                )
            ]
            new_digests += hash_tree.compute_ancestor_digests(
                new_digests[-1], proof[height:]
            )
        yield member["doc_id"], member["digest"], block.subroot, proof, new_digests


def _flat_map_blocks(
    blocks: DataFrame,
    block_size: int,
    emit_rows: Callable[[_Block], Iterator],
    schema: str,
) -> DataFrame:
    """Apply `emit_rows` to one block at a time. Output batches are small because each row may hold a full proof."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_blocks = (
            _Block(block_size, **block.as_py())
            for batch in batches
            for block in batch.to_struct_array()
        )
        rows = (row for block in decoded_blocks for row in emit_rows(block))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return blocks.mapInArrow(process_batches, schema)
