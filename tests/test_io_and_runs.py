"""Sources and sinks: CSV scans, partitioned writes, ingest quarantine and the run manifest."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.facts import FACT_COLUMNS
from shelfwise.plans import decisions, quality
from shelfwise.plans.common import fact_for
from shelfwise.policy import Policy
from shelfwise.sources import schemas, sinks
from shelfwise.sources.sinks import fingerprint_files, write_table
from shelfwise.sources.tables import read_sales_tables, read_table
from tests.conftest import assert_same_rows


def test_csv_tables_build_the_same_fact(spark, sf0001, tmp_path):
    for name in schemas.RAW_SALES:
        df = read_table(spark, sf0001, name, schemas.RAW_SALES[name])
        write_table(df, str(tmp_path / f"{name}.csv"), "csv")
    from_csv = fact_for(read_sales_tables(spark, str(tmp_path), "csv"))
    from_parquet = fact_for(read_sales_tables(spark, sf0001))
    cols = list(FACT_COLUMNS)
    assert_same_rows([r.asDict() for r in from_csv.collect()], [r.asDict() for r in from_parquet.collect()], cols)


def test_fact_and_matrix_are_written_partitioned_by_cat(spark, sf0001, tmp_path):
    decisions.fact_table_build(spark, sf0001, output_dir=str(tmp_path))
    decisions.price_band_matrix(spark, sf0001, output_dir=str(tmp_path))
    for table in ("fact", "band_matrix"):
        parts = sorted(p.name for p in (tmp_path / table).iterdir() if p.is_dir())
        assert parts and all(p.startswith("cat=") for p in parts)


def test_ingest_counts_and_quarantine(spark, sf0001, tmp_path):
    counts = {r.tbl: (r.accepted, r.rejected) for r in quality.raw_tables_ingest(spark, sf0001, str(tmp_path)).collect()}
    for name in schemas.RAW_SALES:
        total = read_table(spark, sf0001, name, schemas.RAW_SALES[name]).count()
        assert sum(counts[name]) == total
    quarantine = spark.read.parquet(str(tmp_path / "quarantine" / "products"))
    assert quarantine.count() == counts["products"][1]
    assert quarantine.filter(F.col("failed_rule").isNull()).count() == 0


def test_decision_run_writes_tables_and_manifest(spark, sf0001, tmp_path):
    out = tmp_path / "run"
    rows = {r.tbl: r.rows for r in decisions.category_decision_run(spark, sf0001, output_dir=str(out)).collect()}
    assert set(rows) == {"band_matrix", "scorecard", "delist", "onboarding", "pricing", "promotion"}
    assert rows["pricing"] == 36
    for name, n in rows.items():
        assert spark.read.parquet(str(out / name)).count() == n
    manifest = json.loads((out / "manifest" / "run.json").read_text())
    assert manifest["policy_version"] == "category-decision-v2"
    assert manifest["comparison_categories"] == ["bed_bath_table", "furniture_decor"]
    assert manifest["metrics"]["scorecard_rows"] == rows["scorecard"]
    assert all(r["passed"] for r in manifest["reconciliation"])
    assert Path(out / "manifest" / "input_fingerprints").exists()
    lines = Path(sf0001, "order_lines.parquet")
    if lines.is_file():
        assert manifest["input_sha256"]["order_lines.parquet"] == hashlib.sha256(lines.read_bytes()).hexdigest()
    assert manifest["policy_sha256"] == Policy().fingerprint != Policy(delist_percentile=0.2).fingerprint


def test_csv_round_trip_keeps_infinity_and_nulls(spark, tmp_path):
    from shelfwise.plans.common import publish

    df = spark.createDataFrame(
        [("high", float("inf"), None, 1), ("low", 0.1, "x", None)], "price_band string, roi double, note string, n int"
    )
    back = publish(df, str(tmp_path), "t", (), "csv")
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_decision_tables_round_trip_in_both_formats(spark, sf0001, tmp_path):
    rows = decisions.decision_tables_roundtrip(spark, sf0001, output_dir=str(tmp_path)).collect()
    assert len(rows) == 12 and {r.format for r in rows} == {"csv", "parquet"}
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)
    assert (tmp_path / "csv" / "price_band_matrix").exists()


def test_multiset_comparison_sees_a_missing_copy(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    r = decisions.multiset_comparison([("t", "f", a, b)]).first()
    assert (r.rows_written, r.rows_read, r.identical) == (3, 2, False)


@pytest.mark.parametrize("python_opens", [True, False])
def test_files_are_hashed_where_they_lie(spark, tmp_path, monkeypatch, python_opens):
    files = {"a b%20c.gz": b"\x1f\x8b no archive", "in/large": b"x" * 2_500_000, "in/empty": b"", "small": b"ab"}
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    if not python_opens:
        monkeypatch.setattr(sinks, "_python_opens", lambda uri: False)
    rows = fingerprint_files(spark, str(tmp_path)).collect()
    assert [(r.path, r.bytes) for r in rows] == sorted((name, len(content)) for name, content in files.items())
    assert all(r.sha256 == hashlib.sha256((tmp_path / r.path).read_bytes()).hexdigest() for r in rows)


@pytest.mark.parametrize("job", [decisions.delist_list, decisions.pricing_scenarios, decisions.promo_review])
def test_jobs_start_from_a_stored_fact(spark, sf0001, out_dir, job):
    decisions.fact_table_build(spark, sf0001, output_dir=out_dir)
    stored = job(spark, sf0001, fact_dir=f"{out_dir}/fact")
    built = job(spark, sf0001)
    assert stored.count() > 0
    assert stored.exceptAll(built).isEmpty() and built.exceptAll(stored).isEmpty()


def test_large_csv_is_read_by_several_tasks(spark, tmp_path):
    line = "o{0},1,p,s,2018-01-01 00:00:00,1.50,0.10"
    rows = "\n".join(["order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value", *[line.format(i) for i in range(20_000)]])
    (tmp_path / "order_lines.csv").write_text(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        lines = read_table(spark, str(tmp_path), "order_lines", schemas.ORDER_LINES, "csv")
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
        assert lines.where("price = 1.5").select("order_id").distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
