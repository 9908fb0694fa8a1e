"""Streaming jobs fed file by file, stopped and restarted on the same checkpoint."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.facts import FACT_COLUMNS
from shelfwise.operators.quality import dedup_lines
from shelfwise.plans.common import catalogue_fact, policy_fact, sales
from shelfwise.streaming import jobs
from shelfwise.streaming.sinks import KeyedUpdateLog
from tests.conftest import assert_same_rows, data_root

STATIC = ["shop_orders", "products", "category_names", "band_margins"]


@pytest.fixture()
def arriving(tmp_path):
    """A table folder whose order lines and reviews arrive as part files, late rows first."""
    src = data_root() / "sf0.001"
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in STATIC:
        shutil.copy(src / f"{name}.parquet", folder / f"{name}.parquet")
    parts = {}
    for name in ("order_lines", "order_reviews"):
        table = pq.read_table(src / f"{name}.parquet")
        n = table.num_rows
        # Reverse order: the newest rows arrive first, the oldest last.
        table = table.take(list(range(n - 1, -1, -1)))
        chunks = [table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)]
        (folder / f"{name}.parquet").mkdir()
        parts[name] = chunks
    return folder, parts


def _arrive(folder: Path, parts, name: str, upto: int) -> None:
    for i, chunk in enumerate(parts[name][:upto]):
        target = folder / f"{name}.parquet" / f"part-{i:03d}.parquet"
        if not target.exists():
            pq.write_table(chunk, target)


def _run(tmp_path, name, snapshot_every=2):
    return jobs.StreamRun(str(tmp_path / name / "out"), str(tmp_path / name / "cp"), 1, snapshot_every)


def test_fact_append_survives_restart(spark, arriving, tmp_path):
    folder, parts = arriving
    for name in ("order_reviews",):
        _arrive(folder, parts, name, 3)
    run = _run(tmp_path, "fact")
    _arrive(folder, parts, "order_lines", 2)
    jobs.streaming_fact_append(spark, str(folder), run=run)
    _arrive(folder, parts, "order_lines", 3)
    jobs.streaming_fact_append(spark, str(folder), run=run)
    final = jobs.streaming_fact_append(spark, str(folder), run=run)
    batch = policy_fact(spark, str(folder)).select(*FACT_COLUMNS)
    cols = list(FACT_COLUMNS)
    assert_same_rows([r.asDict() for r in final.collect()], [r.asDict() for r in batch.collect()], cols)


def test_band_gmv_and_dedup_match_batch(spark, arriving, tmp_path):
    folder, parts = arriving
    _arrive(folder, parts, "order_reviews", 3)
    band_run, dedup_run = _run(tmp_path, "band"), _run(tmp_path, "dedup")
    for upto in (1, 3):
        _arrive(folder, parts, "order_lines", upto)
        bands = jobs.streaming_band_gmv(spark, str(folder), run=band_run)
        dedup = jobs.streaming_dedup_lines(spark, str(folder), run=dedup_run)
    fact = catalogue_fact(spark, str(folder))
    want = fact.groupBy("cat", "price_band").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv"), F.count_distinct("product_id").alias("skus")
    )
    cols = ["cat", "price_band", "items", "gmv", "skus"]
    assert_same_rows([r.asDict() for r in bands.collect()], [r.asDict() for r in want.collect()], cols, ["cat", "price_band"])
    clean = dedup_lines(sales(spark, str(folder)).lines)
    assert dedup.count() == clean.count() == clean.select("order_id", "order_item_id").distinct().count()
    # Three batches with a snapshot after every second one: the read combines a snapshot and a later batch.
    assert (Path(band_run.output) / "snapshots" / "side=0" / "_upto").read_text() == "1"


def test_orders_that_arrive_between_runs_are_seen(spark, arriving, tmp_path):
    folder, parts = arriving
    _arrive(folder, parts, "order_reviews", 3)
    orders = pq.read_table(folder / "shop_orders.parquet").to_pylist()
    lines = pq.read_table(data_root() / "sf0.001" / "order_lines.parquet").to_pylist()
    schema = {n: pq.read_schema(data_root() / "sf0.001" / f"{n}.parquet") for n in ("shop_orders", "order_lines")}
    (folder / "shop_orders.parquet").unlink()
    run = _run(tmp_path, "daily")
    half = {o["order_id"] for o in orders[::2]}
    for name in ("shop_orders", "order_lines"):
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
    for part, first in (("a", True), ("b", False)):
        for name, rows in (("shop_orders", orders), ("order_lines", lines)):
            own = [r for r in rows if (r["order_id"] in half) == first]
            pq.write_table(pa.Table.from_pylist(own, schema[name]), folder / f"{name}.parquet" / f"{part}.parquet")
        items = jobs.streaming_seller_daily_gmv(spark, str(folder), run=run).agg(F.sum("items")).first()[0]
        batch = policy_fact(spark, str(folder)).count()
    delivered = {o["order_id"] for o in orders if o["order_status"] == "delivered"}
    assert items == sum(line["order_id"] in delivered for line in lines)
    assert batch == policy_fact(spark, str(data_root() / "sf0.001")).count()


def test_review_means_upsert(spark, arriving, tmp_path):
    folder, parts = arriving
    run = _run(tmp_path, "reviews")
    _arrive(folder, parts, "order_lines", 3)
    _arrive(folder, parts, "order_reviews", 1)
    jobs.streaming_review_means(spark, str(folder), run=run)
    _arrive(folder, parts, "order_reviews", 3)
    got = jobs.streaming_review_means(spark, str(folder), run=run)
    reviews = sales(spark, str(folder)).reviews
    want = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("review_rows"), F.avg("review_score").alias("review_score"))
    cols = ["order_id", "review_rows", "review_score"]
    assert_same_rows([r.asDict() for r in got.collect()], [r.asDict() for r in want.collect()], cols, ["order_id"])


def test_lines_and_orders_wait_for_each_other(spark, arriving, tmp_path):
    """Lines come newest first and orders oldest first, over three runs, so most wait for their other half."""
    folder, parts = arriving
    _arrive(folder, parts, "order_reviews", 3)
    orders = pq.read_table(folder / "shop_orders.parquet")
    (folder / "shop_orders.parquet").unlink()
    (folder / "shop_orders.parquet").mkdir()
    (folder / "order_lines.parquet").mkdir(exist_ok=True)
    third = -(-orders.num_rows // 3)
    run, sizes = _run(tmp_path, "match"), []
    for i in range(3):
        pq.write_table(orders.slice(i * third, third), folder / "shop_orders.parquet" / f"{i}.parquet")
        _arrive(folder, parts, "order_lines", i + 1)
        fact = jobs.streaming_order_line_match(spark, str(folder), run=run)
        sizes.append(fact.count())
    again = jobs.streaming_order_line_match(spark, str(folder), run=run)
    batch = policy_fact(spark, str(folder)).select(*FACT_COLUMNS)
    assert_same_rows([r.asDict() for r in again.collect()], [r.asDict() for r in batch.collect()], list(FACT_COLUMNS))
    assert sizes[0] < sizes[1] < sizes[2] == again.count()


@pytest.mark.parametrize("every", [3, 0])
def test_update_log_stays_small_across_restarts(spark, tmp_path, every):
    schema, latest = "k int, v int", {}
    for i in range(14):
        rows = [(i % 5, i), (7, -i)]
        latest |= dict(rows)
        log = KeyedUpdateLog(str(tmp_path), ["k"], every)
        log(spark.createDataFrame(rows, schema), i)
        if i % 4 == 0:
            log(spark.createDataFrame(rows, schema), i)  # The batch is replayed.
    batches = list((tmp_path / "updates" / f"every={every}").iterdir())
    assert len(batches) == (6 if every else 14)
    read = KeyedUpdateLog(str(tmp_path), ["k"], 2)
    assert dict(map(tuple, read.current(spark, spark.createDataFrame([], schema).schema).collect())) == latest
    read(spark.createDataFrame([(0, 99)], schema), 14)
    assert dict(map(tuple, read.current(spark, spark.createDataFrame([], schema).schema).collect())) == latest | {0: 99}
