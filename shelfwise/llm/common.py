"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.sinks import run_folder


#: What an operator keeps in a Python worker between its tasks, such as a tokenizer with its known words.
_KEPT: dict[str, object] = {}


def kept(name: str, make: Callable[[], object] | None = None) -> object:
    """The object that this Python worker keeps under ``name``, made on first use.

    Spark reuses workers for later jobs, so whatever is kept under another
    name, by an operator that is done, is let go.
    """
    for other in [k for k in _KEPT if k != name]:
        del _KEPT[other]
    if make and name not in _KEPT:
        _KEPT[name] = make()
    return _KEPT.get(name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


#: Whether Spark removes a plan's shuffle files as soon as the plan has run.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder of the cluster's shared storage and read it from there.

    Unlike ``checkpoint`` this runs the plan a single time, and the files are
    compressed and column-wise.  The stored table outlives lost executors.
    ``drop_shuffles`` frees the executors' disks of the plan's shuffle files
    once the table is there, for operators that shuffle whole texts.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, str(drop_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer ``column`` so that no value of it is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(column)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def map_rows(
    df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, object]], schema: str
) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``df``; it returns the output columns by name, in schema order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("nothing")
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(rows(batch))

    return df.mapInArrow(run, schema)
