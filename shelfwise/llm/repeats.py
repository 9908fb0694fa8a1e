"""Remove long passages that occur more than once anywhere in a corpus, found by sorting suffixes.

Every string of ``length`` bytes (200) counts, at every byte of every text.
Sorting all suffixes of a corpus in one place is out of the question, so equal
strings are first brought together, and only what may repeat is sorted:

* Of the short grams within a string one has the smallest hash.  Equal strings
  agree on it, and so do most neighbouring strings: a text falls into *runs* of
  strings with one such key, about 85 strings each.
* Runs are grouped by key.  Runs that are equal as a whole are counted, not
  repeated in the group.  A key that occurs once ends the matter for its run, unless
  its gram lies in the run twice.
* The different runs of one key meet in one task, which sorts their suffixes:
  a multikey quicksort, with eight bytes as one character, orders them to a
  shallow depth.  Groups that still share all of it have long prefixes in
  common.  Blind tries order those: a node skips to the first character in which
  its members differ from one of them, and branches on that character alone.
  Suffixes that end in the same leaf repeat.

A passage in so many texts that its runs would overload a task is broken up:
each of its strings becomes a run with the hash of all its bytes as its key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import map_rows, store, whole_groups

LENGTH = 200
#: Bytes that the multikey quicksort compares before the blind tries take over.
SHALLOW = 32
#: A key with more runs than this is broken up; so there is at most one such key in 4 MB of text.
CROWDED = 50_000
STRINGS_AT_ONCE = 1 << 15
#: Low bits of a gram's hash that make room for its place; with the grams after them, the strings at once fit in.
_PLACE = np.uint64(16)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TEXT = ["text_id", "n_bytes"]


def remove_repeats(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else in the table.

    Returns one row per input row: ``doc_id``, the ``text`` that is left as
    UTF-8 bytes, ``n_bytes`` before the cut, ``n_removed``, and ``n_spans``, the
    number of passages cut.  Texts are judged as they came in, so of two equal
    passages both go, and repeated rows lose their whole text if it is long
    enough.  Occurrences may overlap and may lie in one text.  A NULL text is
    empty; texts shorter than ``length`` stay as they are.  An empty table
    gives an empty result.  ``length`` must be 16 or more.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_id"), F.octet_length("text").alias("n_bytes")
    )
    runs = store(_runs(texts, length), "text-runs", drop_shuffles=True)
    crowds = [r["key"] for r in runs.groupBy("key").count().where(F.col("count") > crowded).select("key").collect()]
    if crowds:
        runs = store(_runs(texts, length, np.sort(np.array(crowds, np.int64))), "text-runs", drop_shuffles=True)
    strings = runs.groupBy("key", "print").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in (*_TEXT, "start", "strings", "twice")]
    )
    strings = strings.withColumn("rivals", F.count("*").over(Window.partitionBy("key")))
    recurring = store(strings.where("n > 1 or rivals > 1 or twice"), "recurring-runs", drop_shuffles=True)
    found = store(_sorted_repeats(texts, recurring.where("rivals > 1 or twice"), length), "repeats", drop_shuffles=True)
    whole = recurring.where("n > 1").select("key", "print", F.lit(0).alias("from"), (F.col("strings") + length - 1).alias("to"))
    spans = (
        runs.join(whole.unionByName(found), ["key", "print"])
        .select(*_TEXT, (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
        .distinct()
        .groupBy(*_TEXT)
        .agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans"))
    )
    spans = store(spans.select(*_TEXT, "spans.from", "spans.to"), "repeated-spans", drop_shuffles=True)
    return map_rows(
        texts.join(spans, _TEXT, "left").select("doc_id", "text", "from", "to"),
        _cut,
        "doc_id bigint, text binary, n_bytes bigint, n_removed bigint, n_spans bigint",
    )


def _runs(texts: DataFrame, length: int, crowds: np.ndarray | None = None) -> DataFrame:
    """The runs of every text: ``key``, ``print`` (a hash of the run's bytes), ``start``, the number of ``strings``, and whether its gram occurs ``twice`` in it."""
    crowds = np.zeros(0, np.int64) if crowds is None else crowds
    shared = texts.sparkSession.sparkContext.broadcast(crowds)

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        parts = [runs_of(t.as_py().encode(), length, shared.value) for t in batch.column(2)]
        of = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        key, prints, start, strings, twice = (np.concatenate(c) for c in zip(*parts))
        return {
            "text_id": batch.column(0).take(pa.array(of)),
            "n_bytes": batch.column(1).take(pa.array(of)),
            "key": key,
            "print": prints,
            "start": pa.array(start, pa.int32()),
            "strings": pa.array(strings, pa.int32()),
            "twice": twice > 0,
        }

    long = texts.where(F.col("n_bytes") >= length).select(*_TEXT, "text")
    return map_rows(long, rows, "text_id bigint, n_bytes int, key bigint, print bigint, start int, strings int, twice boolean")


def runs_of(raw: bytes, length: int, crowds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, prints, starts and numbers of strings of the runs of one text, and 1 where a key's gram occurs again in a run."""
    found = [(np.zeros(0, np.int64),) * 5]
    for at in range(0, len(raw) - length + 1, STRINGS_AT_ONCE):
        part = raw[at : at + STRINGS_AT_ONCE + length - 1]
        grams = _smallest_grams(part, length)
        keys = (grams >> _PLACE).view(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], keys.size)
        if crowds.size and (split := np.isin(keys[starts], crowds)).any():
            alone = np.concatenate([np.arange(a, b) for a, b in zip(starts[split], ends[split])])
            own = np.array([xxhash.xxh64_intdigest(part[i : i + length]) for i in alone.tolist()], np.uint64)
            keys[alone] = own.view(np.int64)
            starts = np.union1d(starts, alone)
            ends = np.append(starts[1:], keys.size)
        cuts = zip(starts.tolist(), (ends + length - 1).tolist())
        prints = np.array([xxhash.xxh3_64_intdigest(part[a:b]) for a, b in cuts], np.uint64)
        twice = grams[starts] != grams[ends - 1]
        found.append((keys[starts], prints.view(np.int64), starts + at, ends - starts, twice.astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _smallest_grams(raw: bytes, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``raw``, the smallest hash of the grams within it and the gram's place."""
    hashes, size = _characters(np.frombuffer(raw, np.uint8)) * _MIX, 8
    hashes ^= hashes >> np.uint64(29)
    while size < 32 and size * 4 <= length:
        further = hashes[size:]
        hashes = (hashes[:-size] + (further << np.uint64(57) | further >> np.uint64(7))) * _MIX
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    hashes = hashes >> _PLACE << _PLACE | np.arange(hashes.size, dtype=np.uint64)
    grams, seen = length - size + 1, 1
    while seen < grams:
        step = min(seen, grams - seen)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        seen += step
    return hashes


def _characters(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, first byte highest."""
    wide, size = raw.astype(np.uint64), 1
    while size < 8:
        wide = wide[:-size] << np.uint64(8 * size) | wide[size:]
        size *= 2
    return wide


def _sorted_repeats(texts: DataFrame, recurring: DataFrame, length: int) -> DataFrame:
    """Byte ranges (``from``, ``to``) within runs that occur once as a whole, of strings that repeat in another run."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            table = table.combine_chunks()
            content = [c.as_py() for c in table["content"]]
            sizes = np.array([len(c) for c in content])
            strings = sizes - length + 1
            run = np.repeat(np.arange(sizes.size), strings)
            nth = np.arange(run.size) - np.repeat(np.cumsum(strings) - strings, strings)
            at = (np.cumsum(sizes) - sizes)[run] + nth
            group = np.unique(table["key"].to_numpy(), return_inverse=True)[1][run]
            again = repeated(np.frombuffer(b"".join(content), np.uint8), at, group, length)
            again &= (table["n"].to_numpy() == 1)[run]
            before = np.concatenate([[False], again[:-1] & (run[1:] == run[:-1])])
            after = np.concatenate([again[1:] & (run[1:] == run[:-1]), [False]])
            first, last = np.flatnonzero(again & ~before), np.flatnonzero(again & ~after)
            yield pa.RecordBatch.from_pydict(
                {
                    "key": table["key"].take(pa.array(run[first])).combine_chunks(),
                    "print": table["print"].take(pa.array(run[first])).combine_chunks(),
                    "from": pa.array(nth[first], pa.int32()),
                    "to": pa.array(nth[last] + length, pa.int32()),
                }
            )

    # Copies of a text merge before the shuffle, so a text with many of them is sent once.
    distinct = texts.where(F.col("n_bytes") >= length).groupBy(*_TEXT).agg(F.first("text").alias("text"))
    content = F.expr(f"substring(cast(text as binary), start + 1, strings + {length - 1})")
    pieces = distinct.join(recurring, _TEXT).select("key", "print", "n", content.alias("content"))
    placed = pieces.repartition("key").sortWithinPartitions("key")
    return placed.mapInArrow(search, "key bigint, print bigint, from int, to int")


def repeated(text: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes, starting ``at`` these places of ``text``, share ``length`` bytes with another one of their group?"""
    characters = _characters(text)
    depths = [*range(0, length - 7, 8)] + [length - 8] * (length % 8 > 0)
    shallow = [d for d in depths if d < SHALLOW]
    again = np.zeros(at.size, bool)
    live = np.argsort(group, kind="stable")
    live, group = _tied(live, group[live])
    for depth in shallow:
        live, group = _branch(live, group, characters[at[live] + depth])
    deep = np.array(depths[len(shallow) :] + [length])
    while live.size:
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        node = np.cumsum(np.concatenate([[False], group[1:] != group[:-1]]))
        shared = _common(characters, at[live], at[live[heads]][node], deep[:-1])
        skip = np.minimum.reduceat(shared, heads)
        leaf = (skip == deep.size - 1)[node]
        again[live[leaf]] = True
        live, group, skip = live[~leaf], group[~leaf], skip[node][~leaf]
        live, group = _branch(live, group, characters[at[live] + deep[skip]])
    return again


def _branch(live: np.ndarray, group: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of each group by a character, split the groups by it, and leave out suffixes now alone."""
    order = np.lexsort((character, group))
    live, group, character = live[order], group[order], character[order]
    new = np.ones(live.size, bool)
    new[1:] = (group[1:] != group[:-1]) | (character[1:] != character[:-1])
    return _tied(live, np.cumsum(new))


def _tied(live: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    same = group[1:] == group[:-1]
    tied = np.zeros(live.size, bool)
    tied[1:] |= same
    tied[:-1] |= same
    return live[tied], group[tied]


def _common(characters: np.ndarray, a: np.ndarray, b: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many of the characters at ``depths`` each pair of suffixes shares before the first difference."""
    shared = np.full(a.size, depths.size)
    left = np.flatnonzero(a != b)
    for i, depth in enumerate(depths.tolist()):
        differ = characters[a[left] + depth] != characters[b[left] + depth]
        shared[left[differ]] = i
        left = left[~differ]
    return shared


def _cut(batch: pa.RecordBatch) -> dict[str, object]:
    left, removed, passages = [], [], []
    texts = [t.as_py().encode() for t in batch.column(1)]
    for raw, starts, ends in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
        pieces, at, spans = [], 0, 0
        reached = -1
        for start, end in zip(starts or (), ends or ()):
            if start > reached:
                pieces.append(raw[at:start])
                spans += 1
            reached = at = max(reached, end)
        pieces.append(raw[at:])
        left.append(b"".join(pieces))
        removed.append(len(raw) - len(left[-1]))
        passages.append(spans)
    return {
        "doc_id": batch.column(0),
        "text": pa.array(left, pa.binary()),
        "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "n_spans": pa.array(passages, pa.int64()),
    }
