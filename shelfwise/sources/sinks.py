"""Writers, run folders and file fingerprints.

Every job writes under a run folder inside the shared folder that the session
names in ``spark.checkpoint.dir``; a fresh folder per run means overwrites
never touch another run's output.  Written tables are read back with their
schema, which also cuts the lineage of the plan that produced them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 20
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Only a local session without one gets a private folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            # Named in the session only: let DataFrame.checkpoint() use it too.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shelfwise-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/shelfwise/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    rebalance: bool = False,
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet or headered UTF-8 CSV.

    ``rebalance`` asks adaptive execution to reshuffle the rows by the
    partition columns into evenly sized tasks before writing, splitting a
    hot partition value over several tasks: each task then writes few,
    reasonably sized files instead of one small file per value.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_written(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_table`` back with its schema and column order."""
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    elif fmt == "json":
        df = spark.read.schema(schema).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_text_file(spark: SparkSession, path: str) -> str:
    """One small UTF-8 document, such as a policy file, from any file system that the cluster can reach."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(path)
    stream = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(source)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text document (a manifest) through the cluster's file system, replacing it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fingerprint_files(spark: SparkSession, folder: str, pattern: str = "*", names: tuple[str, ...] = ()) -> DataFrame:
    """SHA-256 and size of every file under ``folder`` (or its entries ``names``), path relative to it, sorted.

    Every file is a task of its own, which reads it a megabyte at a time; only
    the list of names passes through Spark's driver.  Stores that Python cannot
    open (``pyarrow.fs`` knows local files, HDFS, S3, GCS and Azure) are read by
    Spark instead: a task then holds a whole file, of 2 GiB at most.
    """
    paths = [f"{folder.rstrip('/')}/{n}" for n in names] if names else [folder]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(paths)
    )
    uris = files.inputFiles()
    # Names come as URIs, in which blanks and other characters are encoded.
    listing = spark.createDataFrame([(uri, unquote(uri)) for uri in uris], "uri string, name string")
    if uris and _python_opens(uris[0]):
        hashed = listing.repartition(len(uris)).mapInArrow(_hash_files, "name string, sha256 string, bytes bigint")
    else:
        # This source leaves out empty files, so they are added from the list.
        content = files.select(_path_part(F.col("path")).alias("key"), F.sha2("content", 256).alias("sha256"), "length")
        hashed = listing.withColumn("key", _path_part(F.col("name"))).join(content, "key", "left").select(
            "name", F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("sha256"), F.coalesce("length", F.lit(0)).alias("bytes")
        )
    prefix = _qualified_path(spark, folder).rstrip("/") + "/"
    key = _path_part(F.col("name"))
    inside = F.when(F.startswith(key, F.lit(prefix)), F.substr(key, F.lit(len(prefix) + 1))).otherwise(key)
    return hashed.select(inside.alias("path"), "sha256", F.col("bytes").cast("bigint")).orderBy("path")


def _python_opens(uri: str) -> bool:
    try:
        filesystem, path = FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, ValueError, NotImplementedError):
        return False


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, name in zip(*(c.to_pylist() for c in batch.columns)):
            filesystem, path = FileSystem.from_uri(uri)
            digest, size = hashlib.sha256(), 0
            with filesystem.open_input_stream(path, compression=None) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digest.update(chunk)
                    size += len(chunk)
            yield pa.RecordBatch.from_pydict({"name": [name], "sha256": [digest.hexdigest()], "bytes": [size]})


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _path_part(c):
    """Drop scheme and authority, so file:/a/b and file:///a/b both read '/a/b'."""
    return F.regexp_replace(c, _SCHEME, "")


def _qualified_path(spark: SparkSession, folder: str) -> str:
    """Absolute path part of ``folder`` as the file system resolves it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toUri().getPath()
