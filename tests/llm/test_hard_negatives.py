"""Mined negatives, against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, row string"


def plain_mining(rows, positives=5, negatives=3) -> list[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, (anchor, a, label) in enumerate(usable):
        if anchor % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v)), i, own, n) for n, (i, v, own) in enumerate(usable)]
        scored.sort()
        for score, positive, *_ in [s for s in scored if s[2] == label and s[3] != at][:positives]:
            hard = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(out)


def made_vectors(n: int, scale: float) -> list[tuple]:
    """Invented vectors around a few centres, with many copies of one, short ones, and unusable ones."""
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(6, 8))
    rows = []
    for i in range(n):
        label = int(draw.integers(0, 4))
        vector = (centres[label + i % 2] + draw.normal(size=8) * 0.4) * scale
        rows.append((i, [float(np.float32(x)) for x in (vector[:5] if i % 40 == 7 else vector)], label, "x", "y"))
    rows += [(n + i, rows[0][1], i % 2, "x", "y") for i in range(90)]
    odd = [(None, rows[1][1], 1), (1001, None, 1), (1010, rows[1][1], None), (1020, [1.0, None], 1), (1030, [math.nan] * 8, 1)]
    return [*rows, *rows[20:22], *[(*r, None, None) for r in [*odd, (1040, [math.inf] * 8, 2), (1050, [], 2)]]]


@pytest.mark.parametrize(("n", "scale", "at_once"), [(700, 0.2, 16384), (300, 9000.0, 7)])
def test_mining_equals_all_pairs(spark, n, scale, at_once):
    rows = made_vectors(n, scale)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    expected = plain_mining(rows)
    assert len(expected) > n / 5
    assert sorted(tuple(r) for r in mined.collect()) == expected


def test_no_anchors(spark):
    table = spark.createDataFrame(made_vectors(20, 1.0), SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_queue_prunes_boxes():
    """Clustered vectors: most leaves are never opened."""
    centres = np.random.default_rng(0).normal(size=(40, 4)) * 1000
    points = np.repeat(centres, 256, axis=0).astype(np.float64) + np.random.default_rng(1).normal(size=(10240, 4))
    points = points[hard_negatives.tiles(np.arange(len(points)), points, [0, 1, 2])]
    ids, labels = np.arange(len(points)), np.zeros(len(points), np.int64)
    anchors = hard_negatives._Anchors(np.array([-1]), np.array([-1]), np.array([0]), points[:1])
    search = hard_negatives.Search(anchors, np.full((1, 1), -np.inf), np.full((1, 1), np.inf), 5, same_label=True)
    opened, match = [], search._match
    search._match = lambda *args: (opened.append(1), match(*args))
    search._stretch(points, ids, ids, labels)
    best = np.lexsort((ids, -(points @ points[0])))[:5]
    assert search.held[2].tolist() == best.tolist() and len(opened) < 10
