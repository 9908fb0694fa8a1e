"""Render conversations for training, with a loss mask over the assistant's words.

A conversation is rendered whole: each turn is ``<|im_start|>``, the role,
``<|im_sep|>``, the text and ``<|im_end|>``.  The three marks are single tokens,
so a text's first and last tokens never reach into the template around it.
What looks like a mark inside a text or role gets a backslash, and reading
takes it away again.

The rendered text is encoded once, with offsets.  Turn spans and token spans
are both in ascending order, so binary search finds each turn's tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import kept

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TRAINED_ROLE = "assistant"
CONVERSATIONS_AT_ONCE = 64
FORMATTED = "conv_id bigint, text string, input_ids array<int>, loss_tokens array<struct<start: int, end: int>>"
_LOOKALIKE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str | None) -> str:
    """Put one more backslash into every ``<|``, so that no text contains a mark; NULL counts as empty."""
    return _LOOKALIKE.sub(r"<\1\\|", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans (start, end) of what the assistant says in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, said = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == TRAINED_ROLE and said:
            spans.append((size + len(head), size + len(head) + len(said)))
        parts += [head, said, END]
        size += len(head) + len(said) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def covered_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each character span the range of tokens that overlap it; ``offsets`` has a token's start and end per row."""
    if not spans:
        return []
    wanted = np.array(spans)
    first = np.searchsorted(offsets[:, 1], wanted[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], wanted[:, 1], side="left")
    return list(zip(first.tolist(), last.tolist()))


def chat_tokenizer(path: str):
    """The tokenizer of ``path`` with the three marks as tokens of their own."""

    def make():
        from tokenizers import AddedToken, Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in MARKS])
        return tokenizer

    return kept(f"chat {path}", make)


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Render and encode each conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``tokenizer`` is the path of a byte-level tokenizer file that every
    executor can open.  Returns ``conv_id``, the rendered ``text``,
    ``input_ids`` and ``loss_tokens``, the token ranges that count in the loss.
    Turns are ordered by ``turn``, then role and text, with NULLs first, so
    repeated turns are all rendered, in a fixed order.  A NULL role or text is
    empty; rows with a NULL ``conv_id`` form one conversation.  An empty table
    gives no rows.
    """
    turns = conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_tokenizer(tokenizer)
        for whole in batches:
            for first in range(0, whole.num_rows, CONVERSATIONS_AT_ONCE):
                batch = whole.slice(first, CONVERSATIONS_AT_ONCE)
                rendered = [render([(t["role"], t["text"]) for t in c]) for c in batch.column(1).to_pylist()]
                ids, ranges = [], []
                for text, spans in rendered:
                    coded = coder.encode(text, add_special_tokens=False)
                    ids.append(coded.ids)
                    covered = covered_tokens(np.array(coded.offsets).reshape(-1, 2), spans)
                    ranges.append([{"start": a, "end": b} for a, b in covered])
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "conv_id": batch.column(0),
                        "text": pa.array([text for text, _ in rendered], pa.string()),
                        "input_ids": pa.array(ids, pa.list_(pa.int32())),
                        "loss_tokens": pa.array(ranges, span),
                    }
                )

    return turns.mapInArrow(rows, FORMATTED)


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation its turns and what the loss covers, read from the rendered text and from the masked ids.

    Returns ``conv_id``, ``turns`` (role and text) and ``loss_texts``, the
    decoded and unescaped texts under the mask in order, with ``formatted_chars``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_tokenizer(tokenizer)
        for whole in batches:
            for first in range(0, whole.num_rows, CONVERSATIONS_AT_ONCE):
                batch = whole.slice(first, CONVERSATIONS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
                said = [
                    [unescape(coder.decode(ids[s["start"] : s["end"]], skip_special_tokens=False)) for s in spans]
                    for ids, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
                ]
                turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "conv_id": batch.column(0),
                        "turns": pa.array(turns, turn),
                        "loss_texts": pa.array(said, pa.list_(pa.string())),
                        "formatted_chars": pa.array([len(t) for t in texts], pa.int64()),
                    }
                )

    schema = "conv_id bigint, turns array<struct<role: string, text: string>>, loss_texts array<string>, formatted_chars bigint"
    return formatted.mapInArrow(rows, schema)


def conversation_digests(read: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of ``read_back`` rows, to compare formatted data with its source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    said = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(said).cast("bigint").alias("loss_chars"),
        F.sha2(said, 256).alias("loss_sha256"),
        "formatted_chars",
    )
