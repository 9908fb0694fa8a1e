"""Shared steps of the jobs: loading inputs, building the fact, publishing outputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.bands import price_band
from shelfwise.operators.facts import FACT_COLUMNS, build_fact
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.sources.sinks import read_written, run_folder, write_table
from shelfwise.sources.tables import SalesTables, read_sales_tables


def sales(spark: SparkSession, folder: str, fmt: str = "parquet") -> SalesTables:
    return read_sales_tables(spark, folder, fmt)


def fact_for(
    tables: SalesTables, policy: Policy = DEFAULT_POLICY, category_names: Iterable[str] | None = ()
) -> DataFrame:
    """The sales fact over the policy categories (default) or every translated category (``None``)."""
    return build_fact(
        tables.lines, tables.orders, tables.products, tables.categories, tables.reviews, policy, category_names
    )


def policy_fact(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fact_for(sales(spark, folder), policy)


def read_fact(spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A fact written earlier, with the price bands of ``policy``; it must hold the policy's categories."""
    return spark.read.parquet(path).select(
        *[price_band("price", policy).alias(c) if c == "price_band" else c for c in FACT_COLUMNS]
    )


def catalogue_fact(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fact_for(sales(spark, folder), policy, None)


def main_fact(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    from pyspark.sql import functions as F

    return policy_fact(spark, folder, policy).filter(F.col("cat") == policy.main_category)


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder for a job that reads it several times.

    Spark reuses a shuffle only when two branches need the same columns; a
    fact feeding a scorecard, its statistics and a band matrix would
    otherwise be rebuilt (three joins over the largest table) per branch.
    The stored table survives the loss of executors and cuts the lineage, and
    each reader scans only the columns it needs.
    """
    spark = df.sparkSession
    path = run_folder(spark, "reused")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)


def publish(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
    rebalance: bool = False,
) -> DataFrame:
    """Overwrite ``folder/name`` with ``df`` and return the stored table."""
    schema = df.schema
    path = f"{folder}/{name}"
    write_table(df, path, fmt, partition_by, rebalance)
    return read_written(df.sparkSession, path, schema, fmt)
