"""Exact duplicates by lookups in a minimal perfect hash index of known texts.

The index holds each distinct digest once.  Digests are dealt by hash over
shards of about ``SHARD_DIGESTS``, and every shard has a minimal perfect hash
of its own: a digest's bucket names a seed and a shift that together send all
digests of the shard to different slots, with no slot left empty.  A slot
holds the full digest, the locator (``doc_id``) of the copy that stays and the
number of copies indexed.  A lookup reads one slot and compares all bytes, so a text that the index does not
hold is never taken for one that it does.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfwise.llm.common import store

SHARD_DIGESTS = 4096
BUCKET_DIGESTS = 4
INDEX = "shard int, digests binary, winners array<bigint>, copies array<bigint>, pilots array<int>"
_GROUPS = ("digest", "first_id", "copies")


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and SHA-256 ``digest`` of each text, with runs of ASCII white space as one space; NULL as empty."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return documents.select(F.col("doc_id").cast("bigint"), F.unhex(F.sha2(plain, 256)).alias("digest"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """Per distinct digest the smallest ``doc_id`` and the number of rows."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))


def build_index(groups: DataFrame) -> DataFrame:
    """A minimal perfect hash index of ``groups`` as ``digest_groups`` returns them, one row per shard."""
    shards = max(1, math.ceil(groups.count() / SHARD_DIGESTS))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        raw = np.frombuffer(b"".join(part["digest"]), np.uint64).reshape(-1, 4)
        pilots, slots = _perfect_hash(raw)
        digests, winners, copies = np.empty_like(raw), np.empty(len(raw), object), np.empty(len(raw), np.int64)
        digests[slots], winners[slots] = raw, [None if pd.isna(x) else int(x) for x in part["first_id"]]
        copies[slots] = part["copies"]
        row = {"shard": part["shard"].iloc[0], "digests": digests.tobytes(), "winners": list(winners), "copies": copies, "pilots": pilots}
        return pd.DataFrame({name: [value] for name, value in row.items()})

    dealt = groups.select(_shard(shards), *_GROUPS)
    return store(dealt.groupBy("shard").applyInPandas(build, INDEX), "digest-index").withColumn("shards", F.lit(shards))


def find(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Look each ``digest`` of ``groups`` up in ``index``.

    ``known`` tells whether it is there, ``winner`` is its locator and ``indexed`` its copies there.
    """
    shards = (index.select("shards").first() or [1])[0]

    def look(part: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        known, winner, indexed = np.zeros(len(part), bool), np.full(len(part), None, object), np.zeros(len(part), np.int64)
        if len(shard) and len(part):
            row = shard.iloc[0]
            raw = np.frombuffer(b"".join(part["digest"]), np.uint64).reshape(-1, 4)
            held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
            slots = _slots(raw, np.asarray(row["pilots"], np.int64), len(held))
            known = (held[slots] == raw).all(axis=1)
            winner[known] = np.asarray(row["winners"], object)[slots[known]]
            indexed[known] = np.asarray(row["copies"], np.int64)[slots[known]]
        found = part[list(_GROUPS)].assign(known=known, indexed=indexed)
        found["winner"] = pd.array([None if pd.isna(x) else int(x) for x in winner], "Int64")
        return found

    dealt = groups.select(_shard(shards), *_GROUPS)
    return (
        dealt.groupBy("shard")
        .cogroup(index.drop("shards").groupBy("shard"))
        .applyInPandas(look, "digest binary, first_id bigint, copies bigint, known boolean, indexed bigint, winner bigint")
    )


def exact_duplicates(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which rows repeat a text that is already there?

    ``history`` is an index of texts kept earlier.  Without one, the half of
    ``documents`` with the smaller ``doc_id`` is indexed, and the other half is
    looked up in it.  Copies of an indexed text give way to its winner.  Texts
    that the index lacks are grouped among themselves, and the smallest
    ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that
    stays), ``group_size`` (rows of ``documents`` with this text), ``kept`` and
    ``text_sha256``.  NULL counts as an empty text.  Of rows that also share
    their ``doc_id``, one is kept.  Copies are counted before the shuffle, so a
    text that fills a third of the table is looked up once.
    """
    digests = store(text_digests(documents), "text-digests")
    if history is not None:
        return _verdicts(digests, _keepers(find(store(digest_groups(digests), "digest-groups"), history), F.col("copies")))
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    older, newer = digests.where(old), digests.where(~old)
    indexed = store(digest_groups(older), "digest-groups")
    found = store(find(digest_groups(newer), build_index(indexed)), "digest-lookups")
    again = found.where("known").select("digest", F.col("copies").alias("again"))
    all_copies = F.col("copies") + F.coalesce("again", F.lit(0))
    first = indexed.join(again, "digest", "left").select("digest", F.col("first_id").alias("keep_id"), all_copies.alias("copies"))
    return _verdicts(older, first).unionByName(_verdicts(newer, _keepers(found, F.col("copies") + F.col("indexed"))))


def _keepers(found: DataFrame, copies: Column) -> DataFrame:
    keeper = F.when(F.col("known"), F.col("winner")).otherwise(F.col("first_id"))
    return found.select("digest", keeper.alias("keep_id"), copies.alias("copies"))


def _verdicts(digests: DataFrame, keepers: DataFrame) -> DataFrame:
    same_id = W.partitionBy("digest", "doc_id").orderBy(F.lit(1))
    return digests.withColumn("copy", F.row_number().over(same_id)).join(keepers, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def _positions(raw: np.ndarray, seed: np.ndarray | int, size: int) -> np.ndarray:
    mixed = (raw[:, 1] ^ (raw[:, 2] * np.asarray(2 * seed + 1, np.uint64))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _buckets(raw: np.ndarray, buckets: int) -> np.ndarray:
    return (raw[:, 0] % np.uint64(buckets)).astype(np.int64)


def _slots(raw: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    pilot = pilots[_buckets(raw, len(pilots))]
    return (_positions(raw, pilot // size, size) + pilot % size) % size


def _perfect_hash(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A pilot per bucket such that ``_slots`` is one-to-one; the largest buckets choose first.

    A pilot is seed * size + shift.  The free slots seen from each member of a
    bucket are intersected, which gives the first shift that suits all at once.
    """
    size = len(raw)
    buckets = max(1, math.ceil(size / BUCKET_DIGESTS))
    bucket = _buckets(raw, buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    members = np.split(order, ends[:-1])
    free = np.ones(2 * size, bool)
    pilots = np.zeros(buckets, np.int32)
    for b in sorted(range(buckets), key=lambda b: -len(members[b])):
        if not len(members[b]):
            break
        own, seed = raw[members[b]], 0
        while True:
            at = _positions(own, seed, size)
            if len(np.unique(at)) == len(at):
                fits = np.logical_and.reduce([free[p : p + size] for p in at])
                if fits[shift := int(fits.argmax())]:
                    break
            seed += 1
        taken = (at + shift) % size
        free[taken] = free[taken + size] = False
        pilots[b] = seed * size + shift
    return pilots, _slots(raw, pilots.astype(np.int64), size)
