"""A persistent Merkle tree over one aligned block of leaves. Nodes are immutable, so versions can share them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

FAN_OUT = 16


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


class ProofStep(NamedTuple):
    """One level of an inclusion proof: the concatenated digests of a node's `left` and `right` siblings."""

    left: str
    right: str


def build_tree(digests: Sequence[str], height: int) -> Node:
    """Build a tree with `height` levels above the leaves. A partial final group is hashed even if it has one node."""
    nodes = [Node(digest) for digest in digests]
    for _ in range(height):
        nodes = [
            _build_parent(tuple(nodes[start : start + FAN_OUT]))
            for start in range(0, len(nodes), FAN_OUT)
        ]
    return nodes[0]


def replace_leaf(tree: Node, height: int, leaf_index: int, digest: str) -> list[Node]:
    """Replace a leaf by path copying and return the new leaf-to-root path. All other nodes are shared with `tree`."""
    if height == 0:
        return [Node(digest)]
    child_index, subtree_leaf_index = divmod(leaf_index, FAN_OUT ** (height - 1))
    path = replace_leaf(
        tree.children[child_index], height - 1, subtree_leaf_index, digest
    )
    return [
        *path,
        _build_parent(
            (*tree.children[:child_index], path[-1], *tree.children[child_index + 1 :])
        ),
    ]


def compute_ancestor_digests(digest: str, steps: Sequence[ProofStep]) -> Iterator[str]:
    """Yield the ancestor digests above a block by hashing with the unchanged siblings at each proof step."""
    for left, right in steps:
        yield (digest := _hash(left + digest + right))


def proofs(
    tree: Node, ancestor_steps: tuple[ProofStep, ...] = ()
) -> Iterator[tuple[ProofStep, ...]]:
    """Yield each leaf's inclusion proof: the steps up to the block root, followed by `ancestor_steps`."""
    if not tree.children:
        yield ancestor_steps
    digests = [child.digest for child in tree.children]
    for child_index, child in enumerate(tree.children):
        yield from proofs(
            child,
            (
                ProofStep(
                    "".join(digests[:child_index]), "".join(digests[child_index + 1 :])
                ),
                *ancestor_steps,
            ),
        )


def _build_parent(children: tuple[Node, ...]) -> Node:
    return Node(_hash("".join(child.digest for child in children)), children)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
