"""Sealed datasets, against a tree that is built anew for every changed row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import manifest, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, leaf string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, per leaf, its siblings from the bottom up."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.extend(nodes[i ^ 1 : (i ^ 1) + 1])
        at = [i // 2 for i in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_seal(rows) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    trees = [plain_tree([leaf_of(r[0], r[3], r[2], r[4], r[1]) for r in g]) for g in groups.values()]
    root, upper = plain_tree([t[0] for t in trees])
    return {
        r[0]: (leaf_of(r[0], r[3], r[2], r[4], r[1]), subroot, root, digest(*path, *above))
        for g, (subroot, paths), above in zip(groups.values(), trees, upper)
        for r, path in zip(g, paths)
    }


def made_rows(n: int) -> list[tuple]:
    """Invented rows: one group holds most of them, another a single row, and some values are missing."""
    langs = ["en"] * 12 + ["de", "de", None, "été", "zz"]
    rows = [
        (3 * i, None if i % 11 == 0 else f"text {i} ü" * (i % 4), langs[i % 17] if i else "only", f"s{i % 3}", None if i % 5 == 0 else i, "x", "y")
        for i in range(n)
    ]
    return rows


@pytest.mark.parametrize("levels", [2, 10])
def test_seal_equals_a_plain_tree(spark, levels):
    rows = made_rows(157)
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = {r.doc_id: r for r in queries.proven_documents(docs, {"n_chars": changed}, levels).collect()}
    expected = plain_seal(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in found.items()} == expected
    for i, row in enumerate(rows):
        tampered = row[0] % 2 == 0 and row[4] is not None
        assert found[row[0]].verified != tampered
        if tampered and i % 10 == 1 or i == 0:
            edited = [*rows[:i], (*row[:4], row[4] + 1 if tampered else row[4], *row[5:]), *rows[i + 1 :]]
            assert found[row[0]].folded_root == plain_seal(edited)[row[0]][2]


def test_versions_copy_only_ancestors(spark):
    docs = spark.createDataFrame([(i, "t", "en", "s", 1, "", "") for i in range(8)], SCHEMA)
    sealed = manifest.seal(docs, "doc_id", "lang", ["text"], {"text": F.when(F.col("doc_id") == 5, "new").otherwise(F.col("text"))})
    copied = {r.key: r.copied for r in sealed.collect()}
    assert len(copied.pop(5)) == 4 and set(copied.values()) == {None}


def test_odd_tables(spark):
    row = (None, None, None, None, None, None, None)
    same = queries.proven_documents(spark.createDataFrame([row, row], SCHEMA), {}).collect()
    leaf = leaf_of(None, None, None, None, None)
    assert [(r.root, r.proof_sha256, r.verified) for r in same] == [(digest(leaf, leaf), digest(leaf), True)] * 2
    lone = queries.proven_documents(spark.createDataFrame([row], SCHEMA), {}).first()
    assert lone.leaf == lone.subroot == lone.root == lone.folded_root and lone.proof_sha256 == digest()
    assert queries.proven_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0
