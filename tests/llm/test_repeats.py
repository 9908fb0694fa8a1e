"""Passages that repeat, against a dictionary of all strings of every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import repeats

SCHEMA = "doc_id bigint, text string, n_bytes string, key string, lang string"
LENGTH = 40


def plain_cut(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 2, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        out.append((bytes(b for b, g in zip(r, gone[1:]) if not g), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with shared passages, near and exact copies, runs of one letter, and odd ones."""
    draw = random.Random(3)
    words = "ant bee cow doe eel fox gnu hen ibis jay kiwi lynx mole newt owl pig quail ram straße été 東京".split()

    def prose(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    made = [prose(draw.randint(1, 120)) for _ in range(60)]
    passage, line = prose(40), prose(5)
    made += [f"{prose(9)} {passage} {prose(9)}" for _ in range(12)]
    made += [f"{prose(9)} {line} {prose(9)}" for _ in range(30)]
    made += [passage[k:] + prose(4) for k in (1, 7, 30)]
    near = prose(200)
    made += [near.replace("fox", "cat", k) for k in range(6)]
    return [*made, *made[:4], made[2], "a" * 300, "a" * 41, "ab" * 90, prose(3000) + near, "", None, " \n", "b" * 39, "c" * 40]


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 8])
def test_cuts_what_repeats(spark, texts, crowded):
    rows = [(None if i == 5 else i, t, "x", "y", None) for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), LENGTH, crowded).collect()
    actual = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.text), r.n_removed, r.n_spans, r.n_bytes) for r in found)
    plain = plain_cut(texts, LENGTH)
    expected = sorted((-1 if i == 5 else i, *p, len((t or "").encode())) for i, (t, p) in enumerate(zip(texts, plain)))
    assert actual == expected
    assert sum(r[2] > 0 for r in actual) > 30 and sum(r[2] == 0 for r in actual) > 30


def test_repeated_rows_lose_their_text_and_empty_tables_stay_empty(spark):
    rows = spark.createDataFrame([(1, "x y z " * 3 + str(i // 2) * 50, "", "", "") for i in range(4)], SCHEMA)
    assert {bytes(r.text) for r in repeats.remove_repeats(rows, LENGTH).collect()} == {b""}
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


@pytest.mark.parametrize("length", [16, 43, 200])
def test_sorting_finds_equal_strings(length):
    draw = np.random.default_rng(length)
    text = np.concatenate([draw.integers(97, 99, 600), np.full(300, 97), np.tile(draw.integers(0, 256, 250), 3)]).astype(np.uint8)
    at = np.arange(text.size - length + 1)
    group = at % 3
    strings = [(g, text[i : i + length].tobytes()) for i, g in zip(at, group)]
    seen = Counter(strings)
    assert repeats.repeated(text, at, group, length).tolist() == [seen[s] > 1 for s in strings]


def test_equal_strings_have_equal_keys():
    draw = np.random.default_rng(1)
    passage = draw.integers(0, 256, 200).astype(np.uint8).tobytes()
    a, b = (repeats._smallest_grams(draw.integers(0, 256, n).astype(np.uint8).tobytes() + passage + b"end", 200)[n] for n in (17, 900))
    assert a >> 16 == b >> 16
