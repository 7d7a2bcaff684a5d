"""Single-machine reference implementations of hard negative mining and Merkle trees."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hard_negatives(
    rows: Sequence[tuple], is_anchor: Callable[[int], bool], top_k: int = 5
) -> list[tuple]:
    """Mine hard negatives by brute force, scoring every anchor against all other (id, label, vector) rows."""
    valid_rows = sorted(
        {
            (id_, label, tuple(v))
            for id_, label, v in rows
            if None not in (id_, label, v, *(v or ()))
        }
    )
    triplets = []
    for anchor in (row for row in valid_rows if is_anchor(row[0])):
        scored = [
            (sum(x * y for x, y in zip(anchor[2], row[2])), *row[:2])
            for row in valid_rows
            if row != anchor
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor[1]
        ][:top_k]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor[1]
                and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            triplets += [
                (anchor[0], positive_id, rank, id_, positive_score, score)
                for rank, (score, id_, _) in enumerate(negatives[:top_k], 1)
            ]
    return sorted(triplets)


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def levels(nodes: list[str]) -> list[list[str]]:
    """Return all levels of the Merkle tree built over `nodes`, from the leaves to the root."""
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *levels(
            [digest(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)]
        ),
    ]


def group_by_source(rows: Sequence[dict]) -> list[list[dict]]:
    """Group rows by source, with both the groups and their rows in Merkle tree order."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row))
    )
    return [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]


def build_audit_proofs(
    rows: Sequence[dict], edit: Callable[[dict], dict]
) -> list[dict]:
    """Return each row's inclusion proof and its leaf-to-root path in a tree rebuilt with only that row edited."""
    groups = group_by_source(rows)
    trees = [levels([leaf(row) for row in group]) for group in groups]
    subroots = [tree[-1][0] for tree in trees]
    top_tree, proofs = levels(subroots), []
    for source_index, (group, tree) in enumerate(zip(groups, trees, strict=True)):
        for position, row in enumerate(group):
            updated_path = []
            if leaf(edit(row)) != leaf(row):
                updated_path = _ancestors(tree[0], position, leaf(edit(row)))
                updated_path += _ancestors(subroots, source_index, updated_path[-1])[1:]
            proofs.append(
                {
                    "doc_id": row["doc_id"],
                    "leaf": leaf(row),
                    "subroot": subroots[source_index],
                    "root": top_tree[-1][0],
                    "proof": _siblings(tree, position)
                    + _siblings(top_tree, source_index),
                    "copies": updated_path,
                }
            )
    return proofs


def _ancestors(nodes: list[str], position: int, new_hash: str) -> list[str]:
    rebuilt_tree = levels([*nodes[:position], new_hash, *nodes[position + 1 :]])
    return [level[position // 16**height] for height, level in enumerate(rebuilt_tree)]


def _siblings(tree: list[list[str]], position: int) -> list[dict]:
    steps = []
    for level in tree[:-1]:
        start = position - position % 16
        steps.append(
            {
                "left": "".join(level[start:position]),
                "right": "".join(level[position + 1 : start + 16]),
            }
        )
        position //= 16
    return steps
