"""Language identification by nearest centroid over character n-grams.

A text becomes a TF-IDF vector of its letters' byte bigrams and trigrams,
hashed to ``DIMENSIONS``.  Each language has several centroids, found by
clustering a sample of its labelled texts, as a language may come in several
styles.  The nearest centroid by cosine names the language.  A text too far
from every centroid is rejected; a short text shares few n-grams with any
centroid, so it is allowed more distance than one with many different n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfwise.llm.common import kept, map_rows, store

DIMENSIONS = 1 << 12
CENTROIDS = 4
SAMPLE_TEXTS = 1000
#: The least cosine to a centroid: at first, per different n-gram, and at most.
LEAST_COSINE = (0.03, 0.001, 0.3)
UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 256
_LETTERS = bytes(b if b > 127 or 97 <= b < 123 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return bool(text) and (text[0].isalpha() or any(map(str.isalpha, text)))


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the bigrams and trigrams of the letters of ``text``, words set off by one space."""
    raw = b" %b " % b" ".join(text.lower().encode().translate(_LETTERS).split())
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(raw) - 2, BYTES_AT_ONCE):
        codes = np.frombuffer(raw, np.uint8, min(BYTES_AT_ONCE + 2, len(raw) - start), start).astype(np.uint32)
        pairs = codes[:-1] << np.uint32(8) | codes[1:]
        triples = pairs[:-1] << np.uint32(8) | codes[2:]
        for grams in (pairs[:-1] + np.uint32(1 << 24), triples):
            counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """``centroids`` (unit rows) of the languages in ``names``, and the weight of each n-gram."""

    names: list[str]
    centroids: np.ndarray
    weights: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts, dtype=np.float32) * self.weights)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's nearest language, the cosine to its centroid, and whether the text is rejected.

        A text without letters is ``und`` with cosine 0, and rejected.
        """
        names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        known = [i for i, t in enumerate(texts) if has_letter(t)] if self.names else []
        for first in range(0, len(known), TEXTS_AT_ONCE):
            part = known[first : first + TEXTS_AT_ONCE]
            counts = np.array([ngram_counts(texts[i]) for i in part])
            near = self.vectors(counts) @ self.centroids.T
            best = near.argmax(axis=1)
            scores[part] = np.clip(near[np.arange(len(part)), best], 0, 1)
            start, step, most = LEAST_COSINE
            rejected[part] = scores[part] < np.minimum(start + step * (counts > 0).sum(axis=1), most)
            for i, b in zip(part, best):
                names[i] = self.names[b]
        return names, scores, rejected


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray) -> np.ndarray:
    """Up to ``CENTROIDS`` cluster centres of unit rows by cosine, starting from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(CENTROIDS, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from up to ``sample_texts`` texts per ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The sample is the texts whose hashed ``doc_id`` is smallest.  Rows with a
    NULL language and texts without letters teach nothing; without any other
    row the model knows no language.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)
    known = labelled.where("lang is not null").select("doc_id", "lang", place.alias("place"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    # The sample lies within the first places of a language; only those rows are sorted, however many there are.
    first = F.col("place") / F.lit(2.0**53) * F.col("texts") <= 2 * sample_texts + 100
    order = W.partitionBy("lang").orderBy("place", "doc_id")
    chosen = (
        # One row per language: far less than the centroids that every task gets.
        known.join(F.broadcast(sizes), "lang")
        .where(first)
        .select("doc_id", "lang", F.row_number().over(order).alias("n"))
        .where(F.col("n") <= sample_texts)
        .select("doc_id", F.col("lang").alias("language"))
    )
    chosen = store(chosen, "language-sample")

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(1).to_pylist()
        counts = [ngram_counts(t).astype("<u4").tobytes() if has_letter(t) else None for t in texts]
        return {"language": batch.column(0), "counts": pa.array(counts, pa.binary())}

    # At most sample_texts ids per language are sent to the tasks.
    texts = labelled.join(F.broadcast(chosen), "doc_id").where("lang = language").select("language", "text")
    sample = store(map_rows(texts, count, "language string, counts binary").where("counts is not null"), "language-counts")

    def spread(part: pd.DataFrame) -> pd.DataFrame:
        rows = _matrix(part)
        return pd.DataFrame({"n": [len(rows)], "texts": [(rows > 0).sum(axis=0).astype("<i8").tobytes()]})

    found = sample.groupBy("language").applyInPandas(spread, "n bigint, texts binary").collect()
    within = sum((np.frombuffer(r["texts"], "<i8") for r in found), np.zeros(DIMENSIONS, np.int64))
    weights = (np.log((1 + sum(r["n"] for r in found)) / (1 + within)) + 1).astype(np.float32)
    model = LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), weights)

    def cluster(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("counts")
        centres = _clusters(model.vectors(_matrix(part)))
        return pd.DataFrame({"language": part["language"].iloc[0], "centre": [c.astype("<f4").tobytes() for c in centres]})

    centres = sample.groupBy("language").applyInPandas(cluster, "language string, centre binary").collect()
    if centres:
        rows = np.array([np.frombuffer(r["centre"], "<f4") for r in centres])
        model = LanguageModel([r["language"] for r in centres], rows, weights)
    return model


def _matrix(part: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(part["counts"]), "<u4").reshape(-1, DIMENSIONS)


def held_out() -> Column:
    """One fifth of the documents, by ``doc_id``, that no model learns from."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Name the language of each text of ``documents``.

    Without a ``model``, one is learned from the labelled documents that are
    not held out.  Returns per input row ``doc_id``, ``held_out``, ``lang_pred``,
    ``score`` (the cosine to the nearest centroid) and ``rejected``.  NULL, empty
    and letterless texts are ``und`` with score 0 and rejected.  Rows with a
    NULL ``doc_id`` count as not held out.  An empty table gives no rows.
    """
    model = model or fit_languages(documents.where(~held_out()))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        names, scores, rejected = shared.value.predict(batch.column(2).to_pylist())
        known = {"doc_id": batch.column(0), "held_out": batch.column(1)}
        return known | {"lang_pred": names, "score": scores, "rejected": rejected}

    picked = documents.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), "text")
    return map_rows(
        picked, rows, "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean"
    )


def keep_known_languages(documents: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """The rows of ``documents``, with all their columns, except those whose text ``identify_languages`` rejects."""
    model = model or fit_languages(documents.where(~held_out()))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(text: pd.Series) -> pd.Series:
        kept("nothing")
        return pd.Series(~shared.value.predict(text.tolist())[2])

    return documents.where(known("text"))
