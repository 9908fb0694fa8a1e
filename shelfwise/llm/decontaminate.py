"""Find and remove passages of benchmark items in training documents.

The benchmark's word n-grams form a hash set that is sent to every task.  A
task turns a document into the numbers that the benchmark's vocabulary gives
its words; windows with a word outside that vocabulary cannot match.  The
hashes of the others are looked up in the set, and each hit is verified word by
word.  The benchmark is read in blocks of at most ``BLOCK_BYTES``, which
bounds what is sent at once; a larger benchmark takes several scans with the
same result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_rows, store

WINDOW_WORDS = 10
#: Text of a block.  Built, it takes about 120 times as much memory on Spark's driver, and 13 times in a broadcast.
BLOCK_BYTES = 2 << 20
WORDS_AT_ONCE = 1 << 18
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z, keeps digits, a-z and all non-ASCII bytes, and turns the rest into spaces.
_TO_WORDS = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
FOUND = "doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


@dataclass
class _Windows:
    """All distinct windows of one length: hashes in ascending order, words, and the items that hold each."""

    hashes: np.ndarray
    words: np.ndarray
    items: list[list[str]]


class Benchmark:
    """A searchable set of item windows."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                found.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set()).add(str(item))
        self.windows = {size: self._sorted(size, rows) for size, rows in found.items()}
        self.longest = max(self.windows, default=1)

    def _sorted(self, size: int, rows: dict[tuple[int, ...], set[str]]) -> _Windows:
        table = np.array(list(rows), np.int64).reshape(-1, size)
        hashes = _rolling(table.ravel(), size)[::size]
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two windows share a hash; read the benchmark in other blocks")
        order = np.argsort(hashes)
        items = [sorted(x) for x in rows.values()]
        return _Windows(hashes[order], table[order], [items[i] for i in order])

    def search(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans (start, end) of ``tokens`` inside any window, and the items found."""
        starts, ends, items = [], [], set()
        for first in range(0, len(tokens), WORDS_AT_ONCE):
            part = tokens[first : first + WORDS_AT_ONCE + self.longest - 1]
            ids = np.fromiter((self.vocabulary.get(w, 0) for w in part), np.int64, len(part))
            if not ids.any():
                continue
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            for size, windows in self.windows.items():
                at = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else ids[:0]
                if not at.size:
                    continue
                hashes = _rolling(ids, size)[at]
                slot = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
                same = windows.hashes[slot] == hashes
                at, slot = at[same], slot[same]
                seen = np.lib.stride_tricks.sliding_window_view(ids, size)[at]
                real = (seen == windows.words[slot]).all(axis=1)
                starts += (at[real] + first).tolist()
                ends += (at[real] + first + size).tolist()
                for i in np.unique(slot[real]):
                    items.update(windows.items[i])
        return merge_spans(zip(starts, ends)), items


def merge_spans(spans) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` word numbers."""
    count = len(ids) - size + 1
    total = np.zeros(count, np.uint64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for i in range(size):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + mixed[i : i + count]
    return total


def find_benchmark_words(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, keep_text: bool = False
) -> DataFrame:
    """Which words of each document lie inside a passage of a benchmark item?

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of digits, letters a-z (A-Z in lower case) and
    non-ASCII characters.  A passage is ``window`` consecutive words of an
    item, or a whole item of fewer words.  Returns per input row ``doc_id``,
    ``n_words``, ``spans`` (word positions, end exclusive, merged), ``items``
    (ids as strings, sorted) and, with ``keep_text``, the ``text``.  NULL and
    empty texts have no words, an item without words matches nothing, items
    that repeat an id count as one, an item without an id is listed as an empty
    string, and an empty benchmark leaves every document clean.
    """
    found = documents.select(
        F.col("doc_id").cast("bigint"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
        "text",
    )
    for shared, last in _blocks(benchmark, window):
        with_text = keep_text or not last
        found = map_rows(found, _scan(shared, with_text), FOUND + ", text string" * with_text)
        if not last:
            found = store(found, "benchmark-scan")
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``documents``, with all their columns, that hold no passage of a benchmark item."""
    for shared, last in _blocks(benchmark, window):

        @F.pandas_udf("boolean")
        def clean(text: pd.Series) -> pd.Series:
            return pd.Series([not shared.value.search(words(t))[0] for t in text], dtype=bool)

        documents = documents.where(clean("text"))
        if not last:
            documents = store(documents, "benchmark-scan")
    return documents


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[Broadcast, bool]]:
    """The benchmark's windows in broadcasts of bounded size, each with whether it is the last."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        built = Benchmark([(r[0], r[1]) for r in rows], window)
        yield benchmark.sparkSession.sparkContext.broadcast(built), block == blocks - 1


def _scan(shared: Broadcast, with_text: bool):
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        counts, spans, items = [], [], []
        for old, named, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4)):
            tokens = words(text.as_py())
            hit, found = shared.value.search(tokens)
            if old:
                hit = merge_spans([*hit, *((s["start"], s["end"]) for s in old)])
            counts.append(len(tokens))
            spans.append([{"start": a, "end": b} for a, b in hit])
            items.append(sorted(found.union(named)))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return {
            "doc_id": batch.column(0),
            "n_words": pa.array(counts, pa.int64()),
            "spans": pa.array(spans, span),
            "items": pa.array(items, pa.list_(pa.string())),
        } | ({"text": batch.column(4)} if with_text else {})

    return rows


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them; a line break marks each cut."""
    at = [m.span() for m in _WORD.finditer(text)]
    kept, last = [], 0
    for start, end in spans:
        kept.append(text[last : at[start][0]])
        last = at[end - 1][1]
    return "\n".join([*kept, text[last:]])


def remove_passages(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``find_benchmark_words`` rows (made with ``keep_text``) with the found passages cut out."""

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [
            cut_words(text.as_py(), [(s["start"], s["end"]) for s in spans]) if spans else text.as_py()
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist())
        ]
        return {"doc_id": batch.column(0), "text": pa.array(texts, pa.string())}

    return map_rows(found.select("doc_id", "text", "spans"), rows, "doc_id bigint, text string")


def contamination_report(found: DataFrame) -> DataFrame:
    """Per row of ``find_benchmark_words``: counts of words, words hit and items, a digest of the items, and the verdict."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
