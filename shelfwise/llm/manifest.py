"""A manifest that shows whether rows of a dataset were tampered with, and which.

Every row is hashed to a leaf.  The leaves of each group of rows (a language)
form a binary hash tree, and the roots of these trees form another one, whose
root stands for the whole dataset.  A row is proven by its siblings: the hashes
beside the way from its leaf to the root.

The tree is persistent.  A changed leaf makes a new version that shares all
untouched nodes with the sealed tree and copies only the leaf's ancestors.  So
a version costs one hash per level, however large the dataset is.

A tree is worked on in aligned blocks of 1,024 neighbouring nodes, one task call
each: ten levels become one node of the next layer, whose nodes form blocks
again.  On the way back each block learns the siblings above it.  A version
copies the ancestors within its own block and carries on with those siblings,
so no upper block ever gathers the versions below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import store

#: Levels of a block: ten make blocks of 1,024 nodes.
LEVELS = 10
_PATH = "path array<string>, subroot string, root string"


def seal(
    rows: DataFrame,
    key: str,
    group: str,
    fields: Sequence[str],
    edits: Mapping[str, Column] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Build the hash tree over ``rows`` and one version of it for each row that ``edits`` change.

    A leaf is the SHA-256 of the ``fields`` in order, each as its length in
    UTF-8 bytes, a colon and its value, or as ``-`` where it is NULL.  Leaves of
    a ``group`` ascend by ``key``.  Two neighbouring nodes become the hash of
    their digests; a last one without a neighbour is hashed alone.  Group roots
    ascend by name, NULL first.

    Returns per row: ``key``, ``leaf``, ``subroot`` (its group's root),
    ``root``, ``path`` (its siblings from the leaf up, each after ``<`` if it is
    on the left or ``>`` if on the right, and empty where there is none),
    ``copied`` (the nodes of the row's own version from the changed leaf to the
    new root; NULL if no edit changes the row) and ``folded_root`` (the root that
    the row as it is now leads to).  ``edits`` maps fields to their new values.  ``levels`` is the height of a block
    and leaves the result alone.

    Repeated rows get leaves of their own, rows with a NULL key come first, and
    an empty table gives an empty result.
    """
    edits = edits or {}
    leaf, edited = (_leaf([new.get(f, F.col(f)) for f in fields]) for new in ({}, edits))
    differs = reduce(Column.__or__, [~F.equal_null(c, F.col(f)) for f, c in edits.items()], F.lit(False))
    # A prefix keeps the order of the names and lets NULL come first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), F.when(differs, edited).alias("edited")))
    layers = _layers(leaves, levels)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "leaf", F.lit(None).cast("string").alias("edited"))
    top = _layers(_placed(subroots), levels)
    no_path = F.array().cast("array<string>")
    above = top[-1].select("tree", "pos", no_path.alias("path"), F.lit("").alias("subroot"), F.col("leaf").alias("root"))
    groups = _paths(top, above, levels).select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "path", F.col("leaf").alias("subroot"), "root")
    return _paths(layers, store(groups, "group-paths"), levels)


def _leaf(values: list[Column]) -> Column:
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree (``pos``) and the number of leaves there (``size``)."""
    order = ("tree", "key", "leaf")
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = store(ordered.withColumn("at", F.monotonically_increasing_id()), "sealed-leaves")
    stored = stored.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    # One row per tree and task; the numbers within a task have no gaps.
    parts = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return stored.join(parts, ["tree", "part"]).select(*leaves.columns, (F.col("at") + F.col("shift")).alias("pos"), "size")


def _layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves and, layer by layer, the roots of their blocks, up to one node per tree."""

    def block_root(nodes: pa.Table) -> pa.Table:
        place = {"tree": nodes["tree"][:1], "pos": [nodes["pos"][0].as_py() >> levels]}
        return pa.table({**place, "size": [-(-nodes["size"][0].as_py() >> levels)], "leaf": _block(nodes, levels)[-1]})

    layers, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while size > 1 or len(layers) == 1:
        nodes = layers[-1].select("tree", "pos", "size", "leaf")
        roots = nodes.groupBy("tree", _block_of("pos", levels)).applyInArrow(block_root, "tree string, pos bigint, size bigint, leaf string")
        layers.append(store(roots, "manifest-layer"))
        size = -(-size >> levels)
    return layers


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _block_of(pos: str, levels: int) -> Column:
    return F.shiftright(pos, levels).alias("block")


def _block(table: pa.Table, levels: int) -> list[list[str]]:
    """All levels of a block, from its nodes to its root."""
    block = [table.sort_by("pos")["leaf"].to_pylist()]
    for _ in range(min(levels, (table["size"][0].as_py() - 1).bit_length())):
        nodes = block[-1]
        block.append([_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)])
    return block


def _siblings(block: list[list[str]], at: int) -> list[str]:
    path = []
    for nodes in block[:-1]:
        other = at ^ 1
        path.append(("<" if other < at else ">") + nodes[other] if other < len(nodes) else "")
        at >>= 1
    return path


def _version(leaf: str, path: list[str]) -> list[str]:
    """The nodes from ``leaf`` to the root beside the siblings of ``path``."""
    nodes = [leaf]
    for sibling in path:
        pair = (sibling[1:], nodes[-1]) if sibling[:1] == "<" else (nodes[-1], sibling[1:])
        nodes.append(_hash(*pair))
    return nodes


def _paths(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Hand the siblings ``above`` the roots down to the leaves, block by block."""

    def hand_down(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes, block = nodes.sort_by("pos"), _block(nodes, levels)
        upper = parent["path"][0].as_py()
        paths = [_siblings(block, i) + upper for i in range(len(nodes))]
        known = {c: pa.repeat(parent[c][0], len(nodes)) for c in ("subroot", "root")}
        return pa.table({"tree": nodes["tree"], "pos": nodes["pos"], "path": pa.array(paths, pa.list_(pa.string())), **known})

    def prove(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes, paths = nodes.sort_by("pos"), hand_down(nodes, parent)
        leaves, edited = nodes["leaf"].to_pylist(), nodes["edited"].to_pylist()
        versions = [_version(new or old, path) for old, new, path in zip(leaves, edited, paths["path"].to_pylist())]
        copied = [v if new else None for v, new in zip(versions, edited)]
        return pa.table(
            {
                "key": nodes["key"],
                "leaf": nodes["leaf"],
                **{c: paths[c] for c in ("path", "subroot", "root")},
                "copied": pa.array(copied, pa.list_(pa.string())),
                "folded_root": pa.array([v[-1] for v in versions], pa.string()),
            }
        )

    for layer in layers[-2:0:-1]:
        above = store(_beside(layer, above, levels).applyInArrow(hand_down, f"tree string, pos bigint, {_PATH}"), "manifest-paths")
    key = layers[0].schema["key"].dataType.simpleString()
    proven = f"key {key}, leaf string, {_PATH}, copied array<string>, folded_root string"
    return _beside(layers[0], above, levels).applyInArrow(prove, proven)


def _beside(layer: DataFrame, above: DataFrame, levels: int):
    """Each block of ``layer`` with the one row that tells what is above it."""
    return layer.groupBy("tree", _block_of("pos", levels)).cogroup(above.groupBy("tree", F.col("pos").alias("block")))
