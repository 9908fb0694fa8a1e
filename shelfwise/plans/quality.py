"""Data-quality jobs: ingest validation, raw key audit, order profile, de-duplication, ledger audit."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.ids import id_set
from shelfwise.operators import quality
from shelfwise.plans.common import output_folder, publish, sales
from shelfwise.sources import schemas
from shelfwise.sources.sinks import fingerprint_files, write_table, write_text_file
from shelfwise.sources.tables import read_ledgers, read_table


def raw_tables_ingest(spark: SparkSession, folder: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the five raw tables with fixed schemas and split each into accepted rows and a quarantine.

    Accepted rows are written unchanged under ``accepted/<table>``; rejected
    rows with their first failed rule under ``quarantine/<table>``.  Returns
    accepted and rejected counts per table, taken from the written files.
    """
    out = output_folder(spark, "raw_tables_ingest", output_dir)
    counts = []
    for name, schema in schemas.RAW_SALES.items():
        classified = quality.classify_rows(read_table(spark, folder, name, schema, fmt), quality.INGEST_RULES[name])
        accepted = classified.filter(F.col("failed_rule").isNull()).drop("failed_rule")
        rejected = classified.filter(F.col("failed_rule").isNotNull())
        write_table(accepted, f"{out}/accepted/{name}")
        write_table(rejected, f"{out}/quarantine/{name}")
        counts.append(
            spark.read.parquet(f"{out}/accepted/{name}").select(
                F.lit(name).alias("tbl"), F.lit(1).alias("_a"), F.lit(0).alias("_r")
            )
        )
        counts.append(
            spark.read.parquet(f"{out}/quarantine/{name}").select(
                F.lit(name).alias("tbl"), F.lit(0).alias("_a"), F.lit(1).alias("_r")
            )
        )
    allrows = quality.union_all(counts)
    return allrows.groupBy("tbl").agg(
        F.sum("_a").cast("bigint").alias("accepted"), F.sum("_r").cast("bigint").alias("rejected")
    )


def raw_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines, orphan lines and reviews, shared review ids, unknown products and categories."""
    t = sales(spark, folder)
    return quality.raw_key_audit(t.lines, t.orders, t.products, t.categories, t.reviews)


def order_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, orders with lines, lines and GMV per stored order status."""
    t = sales(spark, folder)
    return quality.order_status_profile(t.orders, t.lines)


def order_lines_dedup(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Order lines with repeated copies removed, written as the clean lines table."""
    clean = quality.dedup_lines(sales(spark, folder).lines)
    return publish(clean, output_folder(spark, "order_lines_dedup", output_dir), "order_lines")


def claim_reference_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's source and assumption ids as clean, sorted sets."""
    claims = read_ledgers(spark, folder).claims
    return claims.select(
        "claim_id", id_set("source_ids").alias("source_set"), id_set("assumption_ids").alias("assumption_set")
    )


def claim_risk_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Which claims rest on open data gaps or unresolved contradictions?"""
    led = read_ledgers(spark, folder)
    return quality.claim_risks(led.claims, led.assumptions, led.gaps, led.contradictions)


def evidence_audit_status(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of the ledger audit in one row: status, ledger sizes, violations and the checks that failed."""
    led = read_ledgers(spark, folder)
    violations = quality.ledger_violations(led.sources, led.claims, led.assumptions, led.gaps, led.contradictions)
    return quality.audit_status(led.by_name(), violations)


def evidence_ledger_audit(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Audit the research ledgers; only a clean set gets a manifest (counts and file hashes).

    Returns the violation rows; an empty result means the evidence set passed.
    With any violation nothing is written at all, intermediate tables included.
    """
    led = read_ledgers(spark, folder)
    violations = quality.ledger_violations(led.sources, led.claims, led.assumptions, led.gaps, led.contradictions)
    if violations.isEmpty():
        summary = {r["item"]: int(r["value"]) for r in quality.audit_summary(led.by_name(), violations).collect()}
        out = output_folder(spark, "evidence_ledger_audit", output_dir)
        names = tuple(f"{n}.parquet" for n in led.by_name())
        fingerprints = fingerprint_files(spark, folder, names=names)
        write_table(fingerprints, f"{out}/ledger_fingerprints", "json")
        hashes = spark.read.schema(fingerprints.schema).json(f"{out}/ledger_fingerprints").collect()
        doc = {
            "status": "passed",
            "generated_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "counts": {k: v for k, v in summary.items() if k != "violations"},
            "ledger_sha256": {r["path"]: r["sha256"] for r in hashes},
        }
        write_text_file(spark, f"{out}/manifest.json", json.dumps(doc, sort_keys=True, indent=2))
    return violations
