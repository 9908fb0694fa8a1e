"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A fingerprint holds, for each of 64 bits, the majority vote of the hashes of a
document's word shingles, so similar texts differ in few bits.  All pairs
within a small Hamming distance are found exactly:

* The 64 bits are divided among ``max_distance // 2 + 1`` trees.  Of two linked
  fingerprints at least one tree sees them at most one bit apart.
* A tree measures, level by level, the Hamming distance of a few bits to that
  level's vantage point.  The distances name the path to a shard.  The more
  fingerprints there are, the fewer bits a level takes and the deeper the tree,
  so shards do not grow with the corpus.
* By the triangle inequality, fingerprints one bit apart lie on the same path
  or on paths that differ by one ring at one level.  Every other branch is
  pruned: a fingerprint is kept in its own shard and copied into those just
  across one of its boundaries.
* Within a shard all fingerprints are compared with those at home there.

Equal fingerprints are merged before the search, and a shard returns at most
one link per fingerprint (to its group's representative), so thousands of
near copies do not become millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_rows, store
from shelfwise.llm.components import connected_components

SEED = 42
VANTAGE = 0x9E3779B97F4A7C15
#: Bits of a level, and the share of random fingerprints that one of them meets in its shard.
LEVELS = {4: (70 / 256) ** 8, 2: (6 / 16) ** 16, 1: 0.5**32}
#: Fingerprints that one should meet in its shard at most.
SHARD_ROWS = 64
SHINGLES_AT_ONCE = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        count = len(part) - size + 1
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8", count)
        octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        seen = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
        ones += (seen @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``documents``."""

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
        return {"doc_id": batch.column(0), "fingerprint": pa.array(values.view(np.int64))}

    picked = documents.select(F.col("doc_id").cast("bigint"), F.col("text"))
    return map_rows(picked, rows, "doc_id bigint, fingerprint bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of the group.  Texts
    are compared in lower case (A-Z) as words split at ASCII white space; NULL,
    empty and blank texts have fingerprint 0 and are linked like any other.
    Rows that repeat a ``doc_id`` are kept; a NULL ``doc_id`` never names a
    group unless the group has no other.  An empty table gives an empty result.
    """
    prints = store(fingerprints(documents, shingle_words), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def bits_of_level(fingerprints: int) -> int:
    """The most bits per level with which shards stay small for so many fingerprints."""
    return next((bits for bits, share in LEVELS.items() if fingerprints * share <= SHARD_ROWS), min(LEVELS))


def links(distinct: DataFrame, max_distance: int = 3, level_bits: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values within ``max_distance`` bits of each other.

    ``level_bits`` follows from their number if it is not given, and leaves the
    groups that the links make alone.
    """
    level_bits = level_bits or bits_of_level(distinct.count())
    shards = distinct.select("fingerprint", F.explode(_shards(max_distance, level_bits)).alias("at")).select(
        F.col("at.shard").alias("shard"), F.col("at.home").alias("home"), "fingerprint"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            # The last shard of a batch may go on in the next one.
            cut = int(np.searchsorted(part[0], part[0][-1]))
            if cut or (held and held[-1][0][-1] != part[0][0]):
                yield from _linked([*held, [x[:cut] for x in part]], max_distance)
                held = []
            held.append([x[cut:] for x in part])
        if held:
            yield from _linked(held, max_distance)

    placed = shards.repartition("shard").sortWithinPartitions("shard")
    return placed.mapInArrow(search, "a bigint, b bigint")


def _shards(max_distance: int, level_bits: int):
    """All (shard, home) places of a fingerprint: its own shard in each tree and those one ring further."""
    trees = max_distance // 2 + 1
    far = F.col("fingerprint").bitwiseXOR(F.lit(_signed(VANTAGE)))
    places = []
    for tree, bits in enumerate(np.array_split(np.arange(64), trees)):
        levels = np.array_split(bits, max(1, len(bits) // level_bits))
        rings, path, step = [], F.lit(tree).cast("bigint"), trees
        for level in levels:
            ring = F.bit_count(far.bitwiseAND(F.lit(_signed(sum(1 << int(b) for b in level))))).cast("bigint")
            path = path + ring * F.lit(step)
            rings.append((ring, len(level), step))
            step *= len(level) + 1
        places.append(F.struct(path.alias("shard"), F.lit(True).alias("home")))
        for ring, most, step in rings:
            across = F.struct((path + F.lit(step)).alias("shard"), F.lit(False).alias("home"))
            places.append(F.when(ring < most, across))
    return F.filter(F.array(*places), lambda p: p.isNotNull())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _linked(parts: list[list[np.ndarray]], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of whole shards, and return one link per linked fingerprint."""
    shard, home, value = (np.concatenate([p[i] for p in parts]) for i in range(3))
    order = np.lexsort((~home, shard))
    shard, home, value = shard[order], home[order], value[order]
    end = np.searchsorted(shard, shard, side="right")
    bits = value.view(np.uint64)
    left, gap, found, held = np.flatnonzero(home), 1, [], 0
    while (left := left[end[left] > left + gap]).size:
        near = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance]
        if near.size:
            found.append((value[near], value[near + gap]))
            held += near.size
            if held > 1 << 20:
                found = [_stars(found)]
                held = found[0][0].size
        gap += 1
    if found:
        a, b = _stars(found)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def _stars(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by links from each member of a group to the group's smallest member."""
    a, b = (np.concatenate([pair[i] for pair in found]) for i in range(2))
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: a.size], at[a.size :]
    label = np.arange(nodes.size)
    while (uneven := label[x] != label[y]).any():
        p, q = label[x[uneven]], label[y[uneven]]
        np.minimum.at(label, np.maximum(p, q), np.minimum(p, q))
        while (further := label[label])[...].tobytes() != label.tobytes():
            label = further
    away = label != np.arange(nodes.size)
    return nodes[away], nodes[label[away]]
