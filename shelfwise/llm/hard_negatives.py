"""Mine hard negatives for contrastive training from labelled vectors.

For an anchor, a positive is one of the best-matching vectors of its own label.
A hard negative has another label and matches the anchor nearly as well as the
positive does, but not so well that its label is in doubt.

The search runs on an R-tree packed by sort-tile-recursion.  Spark sorts all
vectors by their widest coordinate; within a run of 8,192 of them, tiles along
the next ones put like vectors side by side.  Every 256 neighbours share a
minimum bounding box, and every 8 boxes a larger one.  The tree is nothing but
this order, so a task can rebuild the boxes of any stretch that it reads.

A box gives an interval for each coordinate, and with it an interval for the
inner product with an anchor.  A task takes boxes best first from a queue.  A
box is opened only for anchors whose score window it touches and whose worst
match so far it can still reach; a tie may win by its smaller id.  Anchors come
in bounded blocks, each against all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import store
from shelfwise.sources.sinks import run_folder

STEPS = 256
SLAB_ROWS = 8192
LEAF_ROWS = 256
FAN = 8
TILED = 3
#: Anchors that are broadcast and searched for at once.
ANCHORS_AT_ONCE = 16384
#: Larger components could make an inner product overflow.
LARGEST = 1 << 27
INDEX = "row bigint, vec_id bigint, label bigint, anchor boolean, vector array<int>"
FOUND = "query bigint, score bigint, vec_id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score within ``window`` percent of the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on its columns.  A score is the inner product of the components
    in whole steps of 1/256, rounded down.  Higher scores come first, then
    smaller ids.  An anchor is never its own positive, but a repeated row is.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and
    both scores; fewer rows where there are fewer matches.

    Rows take no part if their id, label, vector or any component is NULL, or if
    a component is not finite or too large for exact scores (2**19 or more).
    Components that a shorter vector lacks count as 0.  Without anchors, as in
    an empty table, the result is empty.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, anchors)
    spread = usable.select(F.posexplode("vector")).groupBy("pos").agg(F.stddev_pop("col").alias("spread"), F.max(F.abs("col")).alias("most"))
    spread = sorted(spread.collect(), key=lambda r: (-r["spread"], r["pos"]))
    exact = np.float64 if len(spread) * max([r["most"] for r in spread], default=0) ** 2 < 1 << 53 else np.int64
    index = store(_packed(usable, len(spread), spread[0]["pos"] if spread else 0), "vector-index")
    listed = store(index.where("anchor").withColumn("at", F.monotonically_increasing_id()), "anchors")
    path = run_folder(spark, "hard-negatives")
    spark.createDataFrame([], MINED).write.parquet(path)
    for first, last in _blocks(listed, anchors_at_once):
        block = _Anchors.read(listed.where(F.col("at").between(first, last)).drop("at"), exact)
        _negatives(index, block, _positives(index, block, positives), negatives, window).write.mode("append").parquet(path)
    return spark.read.schema(MINED).parquet(path)


def _usable(vectors: DataFrame, anchors: Column) -> DataFrame:
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).try_cast("int"))
    # NaN is larger than any number, so it is left out with the infinite ones.
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / STEPS))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        whole.alias("vector"),
    )


def _packed(usable: DataFrame, width: int, widest: int) -> DataFrame:
    """The vectors in the order of the tree's leaves."""

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, SLAB_ROWS):
                held.append(batch.slice(start, SLAB_ROWS))
                if sum(b.num_rows for b in held) >= SLAB_ROWS:
                    yield from _tiled(held)
                    held = []
        if held:
            yield from _tiled(held)

    short = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    even = usable.withColumn("vector", F.when(F.size("vector") < width, short).otherwise(F.col("vector")))
    keyed = even.withColumn("along", F.get("vector", F.lit(widest)))
    # Ties are split by id and row, so any number of equal vectors spreads over tasks.
    ordered = keyed.repartitionByRange("along", "vec_id", "row").sortWithinPartitions("along", "vec_id", "row")
    return ordered.drop("along").mapInArrow(tile, INDEX)


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    rows = len(column)
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(dtype).reshape(rows, -1) if len(flat) else np.zeros((rows, 1), dtype)


def _tiled(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slab = pa.Table.from_batches(held)
    points = _matrix(slab["vector"])
    widest = np.argsort(-points.std(axis=0), kind="stable")[:TILED].tolist()
    yield from slab.take(pa.array(tiles(np.arange(len(points)), points, widest))).combine_chunks().to_batches()


def tiles(rows: np.ndarray, points: np.ndarray, along: list[int]) -> np.ndarray:
    """Order ``rows`` so that each run of ``LEAF_ROWS`` is a tile: sort along one coordinate, slice, and tile each slice along the next."""
    pages = -(-len(rows) // LEAF_ROWS)
    if pages <= 1 or not along:
        return rows
    rows = rows[np.argsort(points[rows, along[0]], kind="stable")]
    step = -(-pages // int(np.ceil(pages ** (1 / len(along))))) * LEAF_ROWS
    return np.concatenate([tiles(rows[i : i + step], points, along[1:]) for i in range(0, len(rows), step)])


@dataclass
class _Anchors:
    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    @classmethod
    def read(cls, rows: DataFrame, dtype: type) -> _Anchors:
        table = rows.toArrow()
        return cls(*(table[c].to_numpy() for c in ("row", "vec_id", "label")), _matrix(table["vector"], dtype))


def _blocks(listed: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of ``at`` (both ends included) that hold at most so many rows each."""
    files = listed.groupBy(F.shiftright("at", 33).alias("part")).count().orderBy("part").collect()
    blocks, room = [], 0
    for part, count in files:
        at, end = part << 33, (part << 33) + count
        while at < end:
            if not room:
                blocks.append((at, at))
                room = most
            taken = min(room, end - at)
            at, room = at + taken, room - taken
            blocks[-1] = (blocks[-1][0], at - 1)
    return blocks


def _top(found: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _positives(index: DataFrame, anchors: _Anchors, most: int) -> pa.Table:
    """Per anchor (``query``) the best vectors of its own label: at most ``most`` for each anchor of the block."""
    shared = index.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest, highest = _limits(shared.value.vector.dtype)
        every = np.ones((len(shared.value.row), 1), shared.value.vector.dtype)
        yield from Search(shared.value, every * lowest, every * highest, most, same_label=True).run(batches)

    return _top(index.mapInArrow(search, FOUND), most).select("query", "score", "vec_id").toArrow().sort_by("query")


def _negatives(index: DataFrame, anchors: _Anchors, positives: pa.Table, most: int, window: tuple[int, int]) -> DataFrame:
    query, score, vec_id = (positives[c].to_numpy() for c in ("query", "score", "vec_id"))
    nth = np.arange(query.size) - np.searchsorted(query, query)
    shape = (len(anchors.row), int(nth.max(initial=0)) + 1)
    low, high = np.ones(shape, np.int64), np.zeros(shape, np.int64)
    low[query, nth], high[query, nth] = -(-window[0] * score // 100), window[1] * score // 100
    ids, scores = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    ids[query, nth], scores[query, nth] = vec_id, score
    shared = index.sparkSession.sparkContext.broadcast((anchors, low, high, ids, scores))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high, ids, scores = shared.value
        kind = anchors.vector.dtype
        for found in Search(anchors, low.astype(kind), high.astype(kind), most, same_label=False).run(batches):
            query = found["query"].to_numpy()
            named = [anchors.vec_id[query // low.shape[1]], ids.ravel()[query], scores.ravel()[query]]
            yield pa.RecordBatch.from_arrays([*found.columns, *map(pa.array, named)], [*found.schema.names, *names])

    names = ["anchor_id", "positive_id", "positive_score"]
    found = index.mapInArrow(search, f"{FOUND}, {', '.join(f'{n} bigint' for n in names)}")
    return _top(found, most).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _limits(dtype: np.dtype) -> tuple:
    return (-np.inf, np.inf) if dtype.kind == "f" else (np.iinfo(dtype).min, np.iinfo(dtype).max)


class Search:
    """Best-first search for the ``most`` best matches of each anchor within each of its score windows."""

    def __init__(self, anchors: _Anchors, low: np.ndarray, high: np.ndarray, most: int, same_label: bool):
        self.anchors, self.most, self.same_label = anchors, most, same_label
        #: The least score that still counts: at first the window's lower end, later the worst match held.
        self.least, self.high = low.copy(), high
        self.up, self.down = np.maximum(anchors.vector, 0), np.minimum(anchors.vector, 0)
        self.held = tuple(np.zeros(0, t) for t in (np.int64, anchors.vector.dtype, np.int64))

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"), self.anchors.vector.dtype)
                self._stretch(points, *(batch.column(c).to_numpy() for c in ("row", "vec_id", "label")))
        query, score, vec_id = self.held
        yield pa.RecordBatch.from_pydict({"query": query, "score": score.astype(np.int64), "vec_id": vec_id})

    def _stretch(self, points: np.ndarray, row: np.ndarray, vec_id: np.ndarray, label: np.ndarray) -> None:
        """Search a stretch of the index: build its boxes from the leaves up and take the most promising ones first."""
        sizes = [LEAF_ROWS]
        while sizes[-1] < len(points):
            sizes.append(sizes[-1] * FAN)
        reach = []
        for size in sizes:
            starts = np.arange(0, len(points), size)
            least, most = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
            reach.append((self.up @ least.T + self.down @ most.T, self.up @ most.T + self.down @ least.T))
        queue = [(0, len(sizes) - 1, 0)]
        while queue:
            _, level, box = heapq.heappop(queue)
            worst, best = (side[:, box, None] for side in reach[level])
            open_for = np.flatnonzero(((best >= self.least) & (worst <= self.high)).any(axis=1))
            if not open_for.size:
                continue
            if level:
                for child in range(box * FAN, min((box + 1) * FAN, reach[level - 1][1].shape[1])):
                    heapq.heappush(queue, (-float(reach[level - 1][1][open_for, child].max()), level - 1, child))
            else:
                leaf = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
                self._match(open_for, points[leaf], row[leaf], vec_id[leaf], label[leaf])

    def _match(self, who: np.ndarray, points: np.ndarray, row: np.ndarray, vec_id: np.ndarray, label: np.ndarray) -> None:
        scores = self.anchors.vector[who] @ points.T
        fits = (self.anchors.label[who, None] == label) == self.same_label
        if self.same_label:
            fits &= self.anchors.row[who, None] != row
        found = [self.held]
        windows = self.least.shape[1]
        for nth in range(windows):
            a, b = np.nonzero(fits & (scores >= self.least[who, nth, None]) & (scores <= self.high[who, nth, None]))
            found.append((who[a] * windows + nth, scores[a, b], vec_id[b]))
        if sum(len(f[0]) for f in found[1:]):
            query, score, match = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((match, -score, query))
            query, score, match = query[order], score[order], match[order]
            rank = np.arange(query.size) - np.searchsorted(query, query)
            full = rank == self.most - 1
            self.least.ravel()[query[full]] = score[full]
            kept = rank < self.most
            self.held = query[kept], score[kept], match[kept]
