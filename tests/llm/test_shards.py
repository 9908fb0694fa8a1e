"""Shards against a plain k-d tree over the same places, and in the cases that strain the tree."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import kd_shards

SCHEMA = "doc_id bigint, text string, lang string, source string"


def plain_tree(rows: list, shards: int, ranks: list[dict], first: int = 0) -> dict:
    """Shard of every id: split at the weighted median of the widest dimension, again and again."""
    if shards == 1 or not rows:
        return {r.doc_id: first for r in rows}
    widths = [max(ranks[a][r.at[a]] for r in rows) - min(ranks[a][r.at[a]] for r in rows) for a in range(len(ranks))]
    axis = max(range(len(ranks)), key=lambda a: (widths[a], a))
    rows = sorted(rows, key=lambda r: (r.at[axis], r.place))
    goal, before, cut = sum(r.size for r in rows) * (shards // 2) / shards, 0, 0
    while before + rows[cut].size <= goal:
        before, cut = before + rows[cut].size, cut + 1
    cut += goal - before > rows[cut].size / 2
    left = plain_tree(rows[:cut], shards // 2, ranks, first)
    return left | plain_tree(rows[cut:], shards - shards // 2, ranks, first + shards // 2)


def test_tree_equals_a_plain_one(spark):
    rng = random.Random(5)
    texts = [(i, f"{i} " * rng.randint(1, 400), rng.choice(["en", "en", "de", None]), f"s{rng.randint(0, 6)}") for i in range(160)]
    docs = spark.createDataFrame(texts, SCHEMA)
    bits = 1 << 24
    place = F.pmod(F.xxhash64("text"), F.lit(bits)) * bits + F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    size = F.octet_length("text") + 16
    hashed = [F.pmod(F.xxhash64(c), F.lit(4096)).cast("int") for c in ("source", "lang")]
    at = F.array(F.floor(F.log2(size) * 128).cast("int"), *hashed)
    rows = docs.select("doc_id", size.alias("size"), at.alias("at"), place.alias("place")).collect()
    ranks = []
    for axis in range(3):
        weights = Counter()
        for r in rows:
            weights[r.at[axis]] += r.size
        ranks.append({v: sum(w for u, w in weights.items() if u < v) for v in weights})
    found = {r.doc_id: r.shard for r in kd_shards.shard_documents(docs, shards=5).collect()}
    assert found == plain_tree(rows, 5, ranks)


def test_languages_are_parted_where_nothing_else_differs(spark):
    docs = spark.createDataFrame([(i, f"{i:05}", "de" if i % 2 else "en", "s") for i in range(400)], SCHEMA)
    of_shard = defaultdict(set)
    for r in kd_shards.shard_documents(docs, shards=2).collect():
        of_shard[r.shard].add(r.doc_id % 2)
    assert sorted(map(sorted, of_shard.values())) == [[0], [1]]


def test_copies_share_a_shard_whatever_their_metadata(spark):
    rows = [(i, f"text {i // 4} " * (i // 4 % 30 + 1), ["en", "de"][i % 2], f"s{i % 3}") for i in range(2000)]
    dealt = kd_shards.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
    of_text = defaultdict(set)
    for r in dealt:
        of_text[r.doc_id // 4].add(r.shard)
    assert all(len(shards) == 1 for shards in of_text.values())


def test_target_size_gives_thousands_of_shards(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 84, "x").alias("text"), F.lit("en").alias("lang"), (F.col("id") % 9).cast("string").alias("source"))
    sizes = [r.size for r in kd_shards.shard_documents(docs, target_bytes=2000).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 2000 and sum(sizes) == 40_000 * 100 and max(sizes) <= 2400
