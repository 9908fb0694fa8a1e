"""Streaming jobs over arriving order lines and reviews.

Order lines (or reviews) are read as a stream of files; the dimensions
(orders, products, categories, review means) are static tables joined to
each micro-batch.  No watermark is set: a late line still updates its old day,
hour or band, which is the point of these jobs, so state grows with the number
of keys (orders, products, sellers x days), not with rows, and is kept on disk.
Every job keeps its progress in a checkpoint folder; restarting with the same
folder resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.functions.bands import price_band
from shelfwise.functions.calendar import in_window
from shelfwise.operators.facts import LINE_COLUMNS, delivered_orders, order_review_means, product_categories
from shelfwise.plans.common import output_folder, sales
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.session import RECOMMENDED_CONF
from shelfwise.sources import schemas
from shelfwise.sources.tables import SalesTables
from shelfwise.streaming.sinks import KeyedUpdateLog
from shelfwise.streaming.sources import stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    snapshot_every: int = 20


def _run(folder: str, spark: SparkSession, job: str, run: StreamRun | None) -> StreamRun:
    if run is not None:
        return run
    base = output_folder(spark, job, None)
    return StreamRun(f"{base}/output", f"{base}/checkpoint")


def _static_dimensions(tables: SalesTables, policy: Policy, category_names):
    orders = delivered_orders(tables.orders, policy.delivered_status).join(
        order_review_means(tables.reviews), "order_id", "left"
    )
    return orders, product_categories(tables.products, tables.categories, category_names)


def fact_stream(
    lines: DataFrame, tables: SalesTables, policy: Policy = DEFAULT_POLICY, category_names=()
) -> DataFrame:
    """Arriving order lines turned into fact rows; lines of other categories drop out before they meet their orders."""
    names = policy.categories if category_names == () else category_names
    orders, cats = _static_dimensions(tables, policy, names)
    return (
        lines.select(*LINE_COLUMNS)
        .join(cats, "product_id")
        .join(orders, "order_id")
        .select(
            *LINE_COLUMNS,
            "ts",
            "cat",
            F.col("review_score").cast("double").alias("review_score"),
            price_band("price", policy).alias("price_band"),
        )
    )


def _process(writer: DataStreamWriter, spark: SparkSession, path: str | None = None) -> None:
    """Process what has arrived, then stop.  State is kept on disk, whatever the session's own setting is."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        query = writer.trigger(availableNow=True).start(path)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_fact(fact: DataFrame, run: StreamRun) -> DataFrame:
    writer = fact.writeStream.format("parquet").option("checkpointLocation", run.checkpoint).partitionBy("cat").outputMode("append")
    _process(writer, fact.sparkSession, run.output)
    return fact.sparkSession.read.schema(fact.schema).parquet(run.output).select(*fact.columns)


def streaming_fact_append(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, run: StreamRun | None = None
) -> DataFrame:
    """Append fact rows as order lines arrive; returns the fact table written so far."""
    run = _run(folder, spark, "streaming_fact_append", run)
    lines = stream_table(spark, folder, "order_lines", schemas.ORDER_LINES, run.max_files_per_trigger)
    return _append_fact(fact_stream(lines, sales(spark, folder), policy), run)


def streaming_order_line_match(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, run: StreamRun | None = None
) -> DataFrame:
    """Append fact rows while orders and their lines both arrive; returns the fact table written so far.

    Whichever of the two comes first waits in the state for the other, for as
    long as it takes: no watermark ever drops it.  Only lines in the categories
    of the policy and delivered orders wait.  A line whose order never arrives
    stays there.
    """
    run = _run(folder, spark, "streaming_order_line_match", run)
    lines, orders = (
        stream_table(spark, folder, name, schemas.RAW_SALES[name], run.max_files_per_trigger) for name in ("order_lines", "shop_orders")
    )
    return _append_fact(fact_stream(lines, replace(sales(spark, folder), orders=orders), policy), run)


def streaming_dedup_lines(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit each order line the first time its key is seen; later copies are dropped."""
    run = _run(folder, spark, "streaming_dedup_lines", run)
    lines = stream_table(spark, folder, "order_lines", schemas.ORDER_LINES, run.max_files_per_trigger)
    first = lines.dropDuplicates(["order_id", "order_item_id"])
    writer = first.writeStream.format("parquet").option("checkpointLocation", run.checkpoint).outputMode("append")
    _process(writer, spark, run.output)
    return spark.read.schema(schemas.ORDER_LINES).parquet(run.output)


def _aggregate_stream(stream: DataFrame, keys: list[str], aggs: list, run: StreamRun) -> tuple[KeyedUpdateLog, DataFrame]:
    agg = stream.groupBy(*keys).agg(*aggs)
    log = KeyedUpdateLog(run.output, keys, run.snapshot_every)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint).foreachBatch(log)
    _process(writer, agg.sparkSession)
    return log, agg


def streaming_band_gmv(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, run: StreamRun | None = None
) -> DataFrame:
    """Running items, GMV and distinct products per category and band over arriving lines.

    The state is kept per (cat, band, product) so that distinct products are
    exact; the band rows are aggregated from the current product rows.
    """
    run = _run(folder, spark, "streaming_band_gmv", run)
    lines = stream_table(spark, folder, "order_lines", schemas.ORDER_LINES, run.max_files_per_trigger)
    fact = fact_stream(lines, sales(spark, folder), policy, None)
    keys = ["cat", "price_band", "product_id"]
    log, agg = _aggregate_stream(
        fact, keys, [F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv")], run
    )
    current = log.current(spark, agg.schema)
    return current.groupBy("cat", "price_band").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(F.sum("gmv"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("gmv"),
        F.count(F.lit(1)).alias("skus"),
    )


def streaming_event_hourly_gmv(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, run: StreamRun | None = None
) -> DataFrame:
    """Hourly items, GMV and distinct orders per band of the main category in the event week."""
    run = _run(folder, spark, "streaming_event_hourly_gmv", run)
    lines = stream_table(spark, folder, "order_lines", schemas.ORDER_LINES, run.max_files_per_trigger)
    fact = fact_stream(lines, sales(spark, folder), policy, [policy.main_category])
    event = fact.filter(in_window("ts", policy.event_window)).withColumn(
        "hour_start", F.window("ts", "1 hour").start
    )
    keys = ["hour_start", "price_band", "order_id"]
    log, agg = _aggregate_stream(
        event, keys, [F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv")], run
    )
    current = log.current(spark, agg.schema)
    return current.groupBy("hour_start", "price_band").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(F.sum("gmv"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
    )


def streaming_review_means(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Per order, the count and mean of its review rows so far, upserted by order id."""
    run = _run(folder, spark, "streaming_review_means", run)
    reviews = stream_table(spark, folder, "order_reviews", schemas.ORDER_REVIEWS, run.max_files_per_trigger)
    log, agg = _aggregate_stream(
        reviews,
        ["order_id"],
        [F.count(F.lit(1)).alias("review_rows"), F.sum("review_score").alias("_score_sum")],
        run,
    )
    current = log.current(spark, agg.schema)
    return current.select(
        "order_id", "review_rows", (F.col("_score_sum") / F.col("review_rows")).alias("review_score")
    )


def streaming_seller_daily_gmv(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, run: StreamRun | None = None
) -> DataFrame:
    """Daily delivered items and GMV per seller, updated as lines arrive (late lines update old days)."""
    run = _run(folder, spark, "streaming_seller_daily_gmv", run)
    lines = stream_table(spark, folder, "order_lines", schemas.ORDER_LINES, run.max_files_per_trigger)
    orders = delivered_orders(sales(spark, folder).orders, policy.delivered_status)
    daily = lines.join(orders, "order_id").withColumn("day", F.to_date("ts"))
    log, agg = _aggregate_stream(
        daily, ["seller_id", "day"], [F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv")], run
    )
    current = log.current(spark, agg.schema)
    return current.select(
        "seller_id",
        "day",
        F.col("items").cast("bigint").alias("items"),
        F.coalesce(F.col("gmv"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("gmv"),
    )
