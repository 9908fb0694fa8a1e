"""Quality scores from two classifiers that teach each other.

One classifier sees a document's text as hashed character trigrams, the other
only what a page listing tells: source, language, length and layout.  Both
start from a sample of the labelled documents.  In each round both score all
other documents, and each hands those that it is surest of, with its verdict,
to the other; their share of the corpus grows from round to round.  However
many they are, all are learned from: the corpus is dealt into parts once, a
classifier is fitted to each part where it lies, and Spark averages the fits.
A part of the labels is set aside; on it the two scores are calibrated and
weighed against each other, and the combination scores every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_rows, store, whole_groups

TEXT_DIMENSIONS = 1 << 10
PAGE_HASHES = 64
ROUNDS = 5
#: Each round hands over this share of the documents outside the sample more than the one before.
ROUND_SHARE = 0.05
LABELLED_SAMPLE = 4000
#: With fewer labelled documents of a class, the labels teach nothing.
LEAST_OF_CLASS = 8
#: Documents of a part.  At most about a quarter of them is handed over, for one fit.
PART_ROWS = 16384
#: Margins are counted in steps of a hundredth.
STEPS = 100
CHARS_AT_ONCE = 1 << 20
_UPPER = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed character trigrams, case and punctuation included."""
    raw = b" %b " % (text or "").encode()
    counts = np.zeros(TEXT_DIMENSIONS, np.int64)
    for start in range(0, len(raw) - 2, CHARS_AT_ONCE):
        codes = np.frombuffer(raw, np.uint8, min(CHARS_AT_ONCE + 2, len(raw) - start), start).astype(np.uint32)
        grams = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(22), minlength=TEXT_DIMENSIONS)
    return counts


def text_view(counts: np.ndarray) -> np.ndarray:
    """Shares of the trigrams in each row of counts, as square roots; short texts say less."""
    return np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + 100)).astype(np.float32)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as bytes, the low ones of all counts first, without the zeros at the end."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes().rstrip(b"\0")


def unpack_view(view: int, packed: list[bytes]) -> np.ndarray:
    """Rows of the text view (0) or the page view (1) from their stored form."""
    if view:
        return np.frombuffer(b"".join(packed), np.float32).reshape(len(packed), -1)
    planes = np.frombuffer(b"".join(p.ljust(4 * TEXT_DIMENSIONS, b"\0") for p in packed), np.uint8)
    planes = planes.reshape(len(packed), 4, TEXT_DIMENSIONS)
    return text_view(sum(planes[:, i].astype(np.int64) << 8 * i for i in range(4)))


def page_view(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Source, language, length and layout of a document."""
    raw = (text or "").encode()
    lines = raw.split(b"\n")
    size = len(raw) or 1
    layout = [
        np.log1p(len(raw)) / 10,
        np.log1p(len(lines)) / 5,
        np.log1p(size / len(lines)) / 10,
        1 - len(set(lines)) / len(lines),
        1 - len(raw.translate(None, _UPPER)) / size,
        1 - len(raw.translate(None, _MARKS)) / size,
        1 - len(raw.translate(None, b"0123456789")) / size,
        raw.count(b" ") / size,
    ]
    row = np.zeros(len(layout) * 2 + PAGE_HASHES, np.float32)
    row[: len(layout)] = layout
    row[len(layout) : 2 * len(layout)] = np.sqrt(layout)
    for name in (f"source={source}", f"lang={lang}"):
        row[2 * len(layout) + zlib.crc32(name.encode()) % PAGE_HASHES] += 0.5
    return row


@dataclass
class Linear:
    """A logistic regression on standardised columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.scale) @ self.weights + self.bias


def fit_linear(
    rows: np.ndarray, good: np.ndarray, penalty: float = 1e-3, steps: int = 300, balanced: bool = True
) -> Linear:
    """Fit by accelerated gradient descent.

    With ``balanced`` both classes weigh the same; without, the result is a
    probability among documents like these.
    """
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    x, y = (rows - mean) / scale, good.astype(np.float32)
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    importance = (np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) if balanced else np.ones(len(y))) / len(y)
    importance = importance.astype(np.float32)
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    speed, drift = np.zeros_like(weights), 0.0
    rate = float(4 / (1 + np.square(x).sum(axis=1) @ importance))
    for _ in range(steps):
        error = importance * (_sigmoid(x @ (weights + 0.9 * speed) + bias + 0.9 * drift) - y)
        speed = 0.9 * speed - rate * (error @ x + penalty * weights)
        drift = 0.9 * drift - rate * float(error.sum())
        weights, bias = (weights + speed).astype(np.float32), bias + drift
    return Linear(mean, scale, weights, float(bias))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """The two views' classifiers, their calibrations, and the combination of both."""

    views: tuple[Linear, Linear]
    calibrations: tuple[Linear, Linear]
    combined: Linear

    def scores(self, text_rows: np.ndarray, page_rows: np.ndarray) -> np.ndarray:
        """Columns: probability of good quality by text, by page, and by both."""
        margins = np.column_stack([v.margin(r) for v, r in zip(self.views, (text_rows, page_rows))])
        single = [_sigmoid(c.margin(margins[:, i : i + 1])) for i, c in enumerate(self.calibrations)]
        return np.column_stack([*single, _sigmoid(self.combined.margin(margins))])


def co_train(views: tuple[np.ndarray, np.ndarray], good: np.ndarray, pool: DataFrame) -> QualityModel:
    """Train on labelled rows, every fourth of which only calibrates, and on the ``pool`` of all others.

    ``pool`` has both views as stored, and lies sorted by the ``part`` that a row was dealt to.
    """
    checks = np.arange(len(good)) % 4 == 0
    taught, verdicts = tuple(v[~checks] for v in views), good[~checks]
    models = tuple(fit_linear(v, verdicts) for v in taught)
    shared = pool.sparkSession.sparkContext.broadcast((taught, verdicts))
    for turn in range(1, ROUNDS + 1):
        cuts = _surest(pool, models, turn * ROUND_SHARE, float(verdicts.mean()))
        models = _teach(pool, models, cuts, shared)
    margins = np.column_stack([m.margin(v[checks]) for m, v in zip(models, views)])
    calibrations = tuple(fit_linear(margins[:, i : i + 1], good[checks], balanced=False) for i in range(2))
    return QualityModel(models, calibrations, fit_linear(margins, good[checks], balanced=False))


def _steps(model: Linear, rows: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(model.margin(rows), -30, 30) * STEPS).astype(np.int64)


def _surest(pool: DataFrame, models: tuple[Linear, Linear], part: float, share: float) -> list[tuple[int, int]]:
    """Per classifier the steps up to which a document is surely bad and from which it is surely good.

    They take in ``part`` of the pool, ``share`` of it good, as far as the margins are beyond 1.
    """

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        found = [np.unique(_steps(m, unpack_view(i, batch.column(i).to_pylist())), return_counts=True) for i, m in enumerate(models)]
        return {
            "view": pa.array(np.repeat([0, 1], [len(s) for s, _ in found]), pa.int32()),
            "step": np.concatenate([s for s, _ in found]),
            "n": np.concatenate([n for _, n in found]),
        }

    counted = map_rows(pool.select("text", "page"), rows, "view int, step bigint, n bigint")
    counts = counted.groupBy("view", "step").agg(F.sum("n").alias("n")).orderBy("step").collect()
    cuts = []
    for view in range(2):
        steps, n = (np.array([r[c] for r in counts if r["view"] == view], np.int64) for c in ("step", "n"))
        ends = []
        for order, wanted in ((slice(None), 1 - share), (slice(None, None, -1), share)):
            reached = np.searchsorted(n[order].cumsum(), max(1, part * wanted * n.sum()))
            ends.append(int(steps[order][min(reached, len(steps) - 1)]) if len(steps) else 0)
        cuts.append((min(ends[0], -STEPS - 1), max(ends[1], STEPS)))
    return cuts


def _teach(pool: DataFrame, models: tuple[Linear, Linear], cuts: list[tuple[int, int]], shared) -> tuple[Linear, Linear]:
    """Fit each classifier to the labelled rows and to all documents that the other one is sure of."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught, verdicts = shared.value
        for part in whole_groups(batches, "part"):
            for own, other in ((0, 1), (1, 0)):
                steps = np.concatenate([_steps(models[own], unpack_view(own, b.column(own).to_pylist())) for b in part.to_batches(1024)])
                chosen = np.flatnonzero((steps <= cuts[own][0]) | (steps >= cuts[own][1]))
                if not chosen.size:
                    continue
                rows = unpack_view(other, part.column(other).take(pa.array(chosen)).to_pylist())
                model = fit_linear(np.concatenate([taught[other], rows]), np.concatenate([verdicts, steps[chosen] > 0]))
                weights = model.weights / model.scale
                line = np.append(weights, model.bias - model.mean @ weights).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"view": pa.array([other], pa.int32()), "n": [len(rows)], "line": [line]})

    fits = pool.mapInArrow(fit, "view int, n bigint, line array<double>").select("view", "n", F.posexplode("line"))
    mean = fits.groupBy("view", "pos").agg((F.sum(F.col("n") * F.col("col")) / F.sum("n")).alias("mean")).orderBy("pos").collect()
    new = list(models)
    for view in range(2):
        if line := [r["mean"] for r in mean if r["view"] == view]:
            size = len(line) - 1
            new[view] = Linear(np.zeros(size, np.float32), np.ones(size, np.float32), np.array(line[:-1], np.float32), line[-1])
    return tuple(new)


def fit_quality(documents: DataFrame, labels: DataFrame, labelled_sample: int = LABELLED_SAMPLE) -> QualityModel | None:
    """Co-train on at most so many labelled documents, those with the smallest hashed ``doc_id``, and on all others.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Documents outside
    the sample count as unlabelled.  Returns None where the sample holds fewer
    than ``LEAST_OF_CLASS`` documents of one of the two classes.
    """
    judged = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ids = documents.select("doc_id").where("doc_id is not null").distinct().join(judged, "doc_id")
    chosen = store(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_sample), "quality-sample")

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        texts, sources, langs = (batch.column(i).to_pylist() for i in (1, 2, 3))
        return {
            "doc_id": batch.column(0),
            "text": pa.array([pack_counts(trigram_counts(t)) for t in texts], pa.binary()),
            "page": pa.array([page_view(*x).tobytes() for x in zip(texts, sources, langs)], pa.binary()),
        }

    def viewed(some: DataFrame) -> DataFrame:
        picked = some.select(F.col("doc_id").cast("bigint"), "text", "source", "lang")
        return map_rows(picked, rows, "doc_id bigint, text binary, page binary")

    # The sample is bounded by the argument.
    known = F.broadcast(chosen)
    seen = viewed(documents.join(known, "doc_id", "left_semi")).join(known, "doc_id").collect()
    seen.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"], r["text"]))
    good = np.array([r["quality"] for r in seen], np.float32)
    if min((good > 0).sum(), (good == 0).sum()) < LEAST_OF_CLASS:
        return None
    views = tuple(unpack_view(i, [bytes(r[v]) for r in seen]) for i, v in enumerate(("text", "page")))
    # The views are smaller than the texts.  They are shuffled once, and each round reads them where they lie.
    parts = -(-documents.count() // PART_ROWS)
    deal = F.abs(F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id())) % (1 << 40))
    others = viewed(documents.join(known, "doc_id", "left_anti")).withColumn("deal", deal)
    dealt = others.select("text", "page", (F.col("deal") % parts).alias("part"), "deal")
    pool = dealt.repartition(parts, "part").sortWithinPartitions("part", "deal").drop("deal")
    return co_train(views, good, store(pool, "quality-pool", drop_shuffles=True))


def _views(texts, sources, langs) -> tuple[np.ndarray, np.ndarray]:
    return (
        text_view(np.array([trigram_counts(t) for t in texts])),
        np.array([page_view(*x) for x in zip(texts, sources, langs)]),
    )


def score_quality(documents: DataFrame, labels: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Score every document from 0 (bad) to 1 (good).

    Returns per input row ``doc_id``, ``quality_score``, the calibrated
    ``text_score`` and ``page_score`` of the single views, and ``keep`` (score
    at least 0.5).  NULL and empty texts are bad: score 0.  Where ``labels``
    hold fewer than ``LEAST_OF_CLASS`` documents of a class nothing can be
    learned, and all other documents are kept with NULL scores.  NULL sources and languages are
    values of their own.
    """
    model = model or fit_quality(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(1).to_pylist()
        scores = np.full((len(texts), 3), np.nan)
        for i in range(0, len(texts) if shared.value else 0, 512):
            part = slice(i, i + 512)
            scores[part] = shared.value.scores(*_views(texts[part], *(batch.column(c)[part].to_pylist() for c in (2, 3))))
        scores[[not t for t in texts]] = 0
        by_text, by_page, both = (pa.array(scores[:, i], from_pandas=True) for i in range(3))
        return {"doc_id": batch.column(0), "quality_score": both, "text_score": by_text, "page_score": by_page}

    picked = documents.select(F.col("doc_id").cast("bigint"), "text", "source", "lang")
    found = map_rows(picked, rows, "doc_id bigint, quality_score double, text_score double, page_score double")
    return found.withColumn("keep", F.coalesce(F.col("quality_score") >= 0.5, F.lit(True)))
