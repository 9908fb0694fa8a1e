"""Links between fingerprints, for trees of every depth."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import simhash


def made_fingerprints(n: int) -> np.ndarray:
    """Random fingerprints, most with relatives up to four bits away."""
    draw = np.random.default_rng(7)
    values = draw.integers(0, 1 << 63, n, dtype=np.uint64) << np.uint64(1)
    for flips in range(1, 5):
        part = values[: n // 4].copy()
        for _ in range(flips):
            part ^= np.uint64(1) << draw.integers(0, 64, part.size, dtype=np.uint64)
        values = np.concatenate([values, part])
    return np.unique(values)


def groups_of(n: int, pairs) -> list[int]:
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("bits", simhash.LEVELS)
def test_every_depth_finds_all_links(spark, bits):
    values = made_fingerprints(600)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    found = [(at[r.a], at[r.b]) for r in simhash.links(table, 3, bits).collect()]
    assert groups_of(len(values), found) == groups_of(len(values), near.tolist())


def test_shards_stay_small_as_the_corpus_grows(spark):
    """Ten times the fingerprints, in a tree as deep as their number asks for, meet no more of each other."""
    assert [simhash.bits_of_level(10**e) for e in (3, 6, 7, 8, 9, 11)] == [4, 4, 2, 2, 1, 1]
    met = []
    for count, bits in ((20_000, 4), (200_000, 2)):
        prints = spark.range(count).select(F.xxhash64("id").alias("fingerprint"))
        places = prints.select(F.explode(simhash._shards(3, bits)).alias("at")).groupBy("at.shard").agg(F.count_if("at.home").alias("n"))
        met.append(places.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0])
    assert met[1] <= met[0] * 1.1
