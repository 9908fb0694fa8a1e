"""Deal documents over shards of near-equal bytes by a k-d tree on their metadata.

Every tree node is split along the metadata dimension in which its documents
spread widest, at the weighted median: the point that divides the bytes as the
node's shards are divided.  Spreads of all dimensions are compared on one scale,
the share of the corpus's bytes that lies between a node's ends.  All nodes of a
level are split at once; the driver holds one cut per node, so its memory and
the plans depend on the number of shards and not on the documents.

The median is found by descent instead of sorting.  A document's place along a
dimension is its coordinate there, then a hash of its text, then a hash of its
id.  Bytes are summed per coordinate, then per 12 further bits within the
interval that holds the median, until that interval is too light to matter.
Equal texts share their metadata (the least among the copies) and their place,
so they go to one shard; only a group of copies with a notable share of a
shard's bytes is divided, by id.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfwise.llm.common import store

DIGIT = 12
HASH_DIGITS = 4
#: An interval of this share of a shard's bytes is not divided further.
TOLERANCE = 0.002
#: The same for an interval that may hold a single group of copies.
COPIES_TOLERANCE = 0.05
BUCKET_ROWS = 50_000
ROW_BYTES = 16


def shard_documents(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """Split ``documents`` into ``shards`` parts, or as many as bring a part to ``target_bytes``.

    A row weighs the UTF-8 bytes of its ``text`` (none for NULL) plus 16.
    Dimensions are the size on a log scale and the columns ``dimensions``;
    NULL is a value of its own there.  Returns per input row ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, which numbers the rows of
    a shard from 0 without gaps.  Repeated rows are dealt like any others.  A
    text larger than a shard's share stays whole.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("bigint")
    shared = {f"axis_{i}": F.pmod(F.xxhash64(n), F.lit(1 << DIGIT)).cast("int") for i, n in enumerate(dimensions)}
    sizes = store(
        documents.select(
            F.col("doc_id").cast("bigint"),
            size.alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            *(c.alias(n) for n, c in shared.items()),
        ),
        "document-sizes",
    )
    differ = F.lit(False)
    for n in shared:
        differ = differ | (F.min(n) != F.max(n))
    # Few texts have copies whose metadata differ; stored, they can be joined without gathering all copies of a text.
    least = sizes.groupBy("text_hash").agg(differ.alias("differ"), *(F.min(n).alias(f"least_{n}") for n in shared))
    copies = store(least.where("differ").drop("differ"), "differing-copies")
    half = DIGIT * HASH_DIGITS // 2
    place = F.shiftleft(_bits(F.col("text_hash"), half), half).bitwiseOR(_bits(F.xxhash64("doc_id"), half))
    by_size = F.least(F.floor(F.log2("size") * 128), F.lit((1 << DIGIT) - 1)).cast("int")
    rows = store(
        sizes.join(copies, "text_hash", "left").select(
            "doc_id",
            "size",
            "text_crc32",
            F.array(by_size, *(F.coalesce(f"least_{n}", n) for n in shared)).alias("at"),
            place.alias("place"),
            F.lit(0).alias("node"),
        ),
        "document-places",
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, math.ceil(total / (target_bytes or total or 1)))
    dealt = _split(rows, shards, total / shards).withColumnRenamed("node", "shard")
    return _numbered(dealt, max(1, math.ceil(count / shards / BUCKET_ROWS))).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def _bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1))


def _split(rows: DataFrame, shards: int, share_bytes: float) -> DataFrame:
    """Split the nodes level by level until ``node`` names the shard of every row.

    A node is named for the first of its shards: its left side keeps the name.
    """
    parts, ranks = {0: shards}, None
    while wide := {first: n for first, n in parts.items() if n > 1}:
        half = _of_node({first: {"ours": n // 2, "of": n} for first, n in wide.items()}, "ours int, of int", shards)
        todo = rows.where(half.isNotNull())
        spread = todo.select("node", "size", F.posexplode("at").alias("axis", "bucket"))
        sums = spread.groupBy("node", "axis", "bucket").agg(F.sum("size").alias("size"))
        if ranks is None:
            ranks = store(_running(sums, "axis").select("axis", "bucket", F.col("before").alias("rank")), "axis-ranks")
        axis = W.partitionBy("node", "axis")
        width = F.max("rank").over(axis) - F.min("rank").over(axis)
        ranked = _running(sums.join(F.broadcast(ranks), ["axis", "bucket"]), "node", "axis").withColumns(
            {"width": width, "goal": F.col("total") * half["ours"] / half["of"]}
        )
        medians = ranked.where("before <= goal and goal < before + size").groupBy("node").agg(
            F.max_by(F.struct("axis", "bucket", "before", "size", "goal"), F.struct("width", "axis")).alias("m")
        )
        found = {r["node"]: r["m"].asDict() | {"low": 0} for r in medians.collect()}
        _descend(todo, found, share_bytes, shards)
        cuts = {}
        for first, m in found.items():
            # The interval at the median goes to the side that it brings nearer to its goal.
            whole_left = m["goal"] - m["before"] > m["size"] / 2
            place = m["low"] + (m["step"] if whole_left else 0)
            cuts[first] = {"axis": m["axis"], "bucket": m["bucket"], "place": place, "right": first + wide[first] // 2}
        cut = _of_node(cuts, "axis int, bucket int, place bigint, right int", shards)
        value = F.col("at")[cut["axis"]]
        right = (value > cut["bucket"]) | ((value == cut["bucket"]) & (F.col("place") >= cut["place"]))
        rows = store(rows.withColumn("node", F.when(right, cut["right"]).otherwise(F.col("node"))), "document-nodes")
        for first, n in wide.items():
            parts |= {first: n // 2, first + n // 2: n - n // 2}
    return rows


def _descend(todo: DataFrame, found: dict[int, dict], share_bytes: float, shards: int) -> None:
    """Narrow each node's median interval digit by digit, for as long as it weighs a notable part of a shard."""
    for m in found.values():
        m["step"] = 1 << DIGIT * HASH_DIGITS
    for digit in range(HASH_DIGITS - 1, -1, -1):
        tolerance = TOLERANCE if digit >= HASH_DIGITS // 2 else COPIES_TOLERANCE
        heavy = {
            n: {"axis": m["axis"], "bucket": m["bucket"], "low": m["low"], "high": m["low"] + m["step"], "goal": m["goal"] - m["before"]}
            for n, m in found.items()
            if m["size"] > tolerance * share_bytes and m.get("rows") != 1
        }
        if not heavy:
            return
        median = _of_node(heavy, "axis int, bucket int, low bigint, high bigint, goal double", shards)
        inside = (F.col("at")[median["axis"]] == median["bucket"]) & (F.col("place") >= median["low"])
        bucket = _bits(F.shiftright("place", digit * DIGIT), DIGIT).alias("bucket")
        sums = todo.where(inside & (F.col("place") < median["high"])).groupBy("node", bucket).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        goal = median["goal"]
        medians = _running(sums, "node").where((F.col("before") <= goal) & (goal < F.col("before") + F.col("size")))
        for r in medians.collect():
            m = found[r["node"]]
            m["low"] += r["bucket"] << digit * DIGIT
            m["before"] += r["before"]
            m["size"], m["rows"], m["step"] = r["size"], r["rows"], 1 << digit * DIGIT


def _of_node(values: dict[int, dict], fields: str, shards: int) -> Column:
    """What ``values`` holds for a row's node, looked up by position; NULL for other nodes."""
    table = json.dumps([values.get(node) for node in range(shards)])
    return F.from_json(F.lit(table), f"array<struct<{fields}>>")[F.col("node")]


def _running(sums: DataFrame, *keys: str) -> DataFrame:
    """Add the weight ``before`` each bucket and in ``total``; a key has at most 4096 buckets."""
    whole = W.partitionBy(*keys)
    upto = whole.orderBy("bucket").rowsBetween(W.unboundedPreceding, 0)
    return sums.withColumn("before", F.sum("size").over(upto) - F.col("size")).withColumn(
        "total", F.sum("size").over(whole)
    )


def _numbered(rows: DataFrame, buckets: int) -> DataFrame:
    """Number the rows of each shard from 0: within buckets of bounded size, after the rows of earlier buckets."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).cast("int"))
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    upto = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, 0)
    starts = counts.select("shard", "bucket", (F.sum("n").over(upto) - F.col("n")).alias("start"))
    own = F.row_number().over(W.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("own", own).join(starts, ["shard", "bucket"]).withColumn(
        "slot", F.col("start") + F.col("own") - 1
    )
