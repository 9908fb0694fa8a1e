"""Token-id files: concatenated ids with Elias-Fano document boundaries.

Documents are written in ascending ``doc_id`` order.  A file row is a block:
the ids of its documents side by side (16-bit where the vocabulary allows it),
and the end of each document and its ``doc_id`` as Elias-Fano sequences, so no
64-bit offset table is stored.  Blocks are Parquet rows: Spark's writer commits
them as a whole, on any storage that Spark reaches, and a task that is run
again replaces its own blocks only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfwise.llm import elias_fano
from shelfwise.llm.common import kept
from shelfwise.llm.elias_fano import EliasFano

END_ID = 1
BLOCK_TOKENS = 1 << 22
#: Words that a task keeps with their ids: more take memory, fewer take time.
KNOWN_WORDS = 1_000_000
BATCH_WORDS = 1 << 17
BLOCKS = (
    "part int, tokens_before bigint, n_docs int, n_null_ids int, n_tokens bigint, id_bytes int, "
    "ids binary, ends binary, doc_ids binary"
)


class TextEncoder:
    """Encodes texts with a tokenizer file, each distinct word once where the tokenizer works word by word.

    A tokenizer that drops white space gives a word the same ids in any text.
    Such words are kept with their ids, up to ``known_words`` at a time; the
    ids are those of encoding the whole text.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4")
        ids = self._ids
        self.by_word = ids("one two") == ids(" one\n\ttwo ") == ids("one") + ids("two")
        self.folds_case = ids("Some Words") == ids("some words")
        self.special = [t.content.encode().lower() for t in self.full.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.known_words = known_words
        # Words of plain lower-case letters pass normalisation unchanged and are never split.
        self.letters = Tokenizer(self.full.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        probe = "the straße où niño encyclopaedia überhaupt zzyzx"
        self.plain_letters = self.letters.encode(probe, add_special_tokens=False).ids == ids(probe)

    def _ids(self, text: str) -> list[int]:
        return self.full.encode(text, add_special_tokens=False).ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian integers of ``dtype``; NULL counts as empty."""
        if not self.by_word:
            for text in texts:
                yield np.array(self._ids(text or ""), self.dtype).tobytes()
            return
        held, size = [], 0
        for text in texts:
            held.append(self._split(text or ""))
            size += len(held[-1])
            if size >= BATCH_WORDS:
                yield from self._join(held)
                held, size = [], 0
        yield from self._join(held)

    def _split(self, text: str) -> list[bytes]:
        raw = text.encode()
        folded = raw.lower()
        if not self.folds_case or any(s in folded for s in self.special):
            return raw.split()
        if raw.isascii():
            return folded.split()
        # A mark may combine with a small letter only, so other words keep their case for the tokenizer.
        return [w.lower() if w.isascii() else w for w in raw.split()]

    def _join(self, held: list[list[bytes]]) -> Iterator[bytes]:
        new = set().union(*held).difference(self.known)
        if len(self.known) + len(new) > self.known_words:
            # The words in use now are mostly the frequent ones; the others make room.
            self.known = {w: self.known[w] for w in set().union(*held) - new}
        self._learn(new)
        for words in held:
            yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        plain, tails = {}, {}
        for word in words:
            text = word.decode()
            stem = text.rstrip(".,!?:;")
            if self.plain_letters and _simple(stem):
                plain[word] = stem.encode()
                tails[word] = text[len(stem) :]
            else:
                self.known[word] = np.array(self._ids(text), self.dtype).tobytes()
        stems = [s for s in set(plain.values()) if s not in self.known]
        if stems:
            coded = self.letters.encode(b" ".join(stems).decode(), add_special_tokens=False)
            ids, of = np.array(coded.ids, self.dtype), np.array(coded.word_ids)
            ends = np.searchsorted(of, np.arange(len(stems)), side="right").tolist()
            for stem, start, end in zip(stems, [0, *ends], ends):
                self.known[stem] = ids[start:end].tobytes()
        marks = {t: np.array(self._ids(t), self.dtype).tobytes() for t in set(tails.values())}
        for word, stem in plain.items():
            self.known[word] = self.known[stem] + marks[tails[word]]


def _simple(stem: str) -> bool:
    """Lower-case letters of Latin-1 only: one pre-token that no normalisation changes."""
    return stem.isalpha() and stem.islower() and max(stem) <= "\xff" and "\xaa" not in stem and "\xba" not in stem


def encoder(path: str, known_words: int = KNOWN_WORDS) -> TextEncoder:
    """The encoder of this process for a tokenizer file, with the words it knows from earlier tasks."""
    return kept(f"{known_words} words of {path}", lambda: TextEncoder(path, known_words))


def write_tokens(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, known_words: int = KNOWN_WORDS
) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document, write the blocks to ``path`` and return them as stored.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    open.  ``known_words`` bounds the memory of a task and leaves the ids alone.  Rows are ordered by ``doc_id``, NULLs first; rows that share a
    ``doc_id`` are each written.  A NULL or empty text is the end id alone.  An
    empty table gives no blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = encoder(tokenizer, known_words), 0
        ids, docs = [], []
        end = np.array([end_id], coder.dtype).tobytes()

        def block() -> pa.RecordBatch:
            nonlocal before
            sizes = np.array([len(x) for x in ids]) // coder.dtype.itemsize
            total, known = int(sizes.sum()), [d for d in docs if d is not None]
            row = (TaskContext.get().partitionId(), before, len(docs), len(docs) - len(known), total, coder.dtype.itemsize)
            row += (b"".join(ids), elias_fano.encode(np.cumsum(sizes)), elias_fano.encode(np.array(known, np.int64)))
            before += total
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow)], schema=arrow)

        held = 0
        for batch in batches:
            for doc, coded in zip(batch.column(0).to_pylist(), coder.encode(t.as_py() for t in batch.column(1))):
                ids.append(coded + end)
                docs.append(doc)
                held += len(ids[-1]) // coder.dtype.itemsize
                if held >= BLOCK_TOKENS:
                    yield block()
                    ids, docs, held = [], [], 0
        if docs:
            yield block()

    types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    arrow = pa.schema([(c.split()[0], t) for c, t in zip(BLOCKS.split(", "), types)])
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS).write.parquet(path)
    return documents.sparkSession.read.schema(BLOCKS).parquet(path)


def read_boundaries(blocks: DataFrame) -> DataFrame:
    """Per stored document its ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and a CRC-32 of its ids.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    by_part = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    starts = by_part.select(
        "part", (F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, 0)) - F.col("n")).alias("part_start")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["ends"]).values()
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins.tolist(), ends.tolist())]
                docs = [None] * row["n_null_ids"] + EliasFano(row["doc_ids"]).values().tolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(docs, pa.int64()),
                        "start": begins + row["part_start"] + row["tokens_before"],
                        "n_tokens": ends - begins,
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    placed = blocks.join(F.broadcast(starts), "part").select(*blocks.columns, "part_start")
    return placed.mapInArrow(rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
