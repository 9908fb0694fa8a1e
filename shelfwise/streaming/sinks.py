"""Idempotent sinks for streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the
current running values of the keys it changed; Spark keeps the running
state in its checkpointed state store.  ``KeyedUpdateLog`` writes each
batch's rows with overwrite, so a batch replayed after a failure replaces its
own output and nothing is counted twice.  The current table is the latest row
per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.sinks import read_text_file, write_text_file


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class KeyedUpdateLog:
    """foreachBatch target that logs each batch's updated rows.

    Every ``snapshot_every`` batches the current table is written as a snapshot,
    so reading it takes the newest snapshot plus only the batches after it,
    however long the stream has run.  The log does not grow either, across
    restarts included: batches are written in turn to twice as many slots as lie
    between two snapshots, and snapshots to two sides, so each write replaces
    what a snapshot has covered since.  With 0 every batch keeps a slot.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    @property
    def updates(self) -> str:
        return f"{self.path}/updates"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, every = batch.sparkSession, self.snapshot_every
        newest, side = self._newest_snapshot(spark)
        if newest is not None and batch_id <= newest:
            return  # A replayed batch whose rows the snapshot already holds.
        slot = batch_id % (2 * every) if every else batch_id
        # The number of slots is part of the path, so a run with another one leaves these rows alone.
        path = f"{self.updates}/every={every}/slot={slot}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
        if every and batch_id % every == every - 1:
            path = f"{self.path}/snapshots/side={1 - side}"
            self.current(spark, batch.schema).write.mode("overwrite").parquet(path)
            # Only a whole snapshot gets this mark, and overwriting removes it first.
            write_text_file(spark, f"{path}/_upto", str(batch_id))

    def _newest_snapshot(self, spark: SparkSession) -> tuple[int | None, int]:
        """The last batch in the newest whole snapshot, and the side that holds it."""
        marks = [(side, f"{self.path}/snapshots/side={side}/_upto") for side in (0, 1)]
        found = [(int(read_text_file(spark, mark)), side) for side, mark in marks if _exists(spark, mark)]
        return max(found, default=(None, 1))

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Latest row per key: the newest snapshot overlaid with the batches logged after it."""
        if not _exists(spark, self.updates):
            return spark.createDataFrame([], schema)
        logged = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        log = spark.read.schema(logged).parquet(self.updates).select(*logged.fieldNames())
        newest, side = self._newest_snapshot(spark)
        if newest is not None:
            snapshot = spark.read.schema(schema).parquet(f"{self.path}/snapshots/side={side}")
            log = log.where(F.col("batch_id") > newest).unionByName(snapshot.withColumn("batch_id", F.lit(newest).cast("bigint")))
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
