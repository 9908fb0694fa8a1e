"""Scans of the raw tables with fixed schemas.

Tables live in one folder as ``<name>.parquet`` or ``<name>.csv`` (a file or a
folder of part files).  Columns are selected by name and cast to the fixed
schema, so only the needed columns reach the scan and extra columns are
ignored.  A large CSV file is split over tasks, unless its table holds free
text, where a line break may lie inside a value.  CSV is read as text and cast with ``try_cast``: a malformed value
becomes NULL, which the ingest checks then reject instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources import schemas


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table of the folder and conform it to ``schema``."""
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        # The fixed schema is applied on read, so no footer has to be read to infer one.
        raw = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("multiLine", name in schemas.FREE_TEXT)
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
    elif fmt == "json":
        raw = spark.read.option("multiLine", True).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema)


@dataclass(frozen=True)
class SalesTables:
    """The five raw marketplace tables."""

    lines: DataFrame
    orders: DataFrame
    products: DataFrame
    categories: DataFrame
    reviews: DataFrame


def read_sales_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> SalesTables:
    """Scan order lines, orders, products, category names and reviews."""
    def r(name: str) -> DataFrame:
        return read_table(spark, folder, name, schemas.RAW_SALES[name], fmt)

    return SalesTables(
        lines=r("order_lines"),
        orders=r("shop_orders"),
        products=r("products"),
        categories=r("category_names"),
        reviews=r("order_reviews"),
    )


def read_band_margins(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The band-to-margin dimension (one row per band, a handful of rows)."""
    return read_table(spark, folder, "band_margins", schemas.BAND_MARGINS, fmt)


def read_price_scenarios(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, folder, "price_scenarios", schemas.PRICE_SCENARIOS, fmt)


@dataclass(frozen=True)
class Ledgers:
    """The research-evidence ledgers, every column as text."""

    sources: DataFrame
    claims: DataFrame
    assumptions: DataFrame
    gaps: DataFrame
    contradictions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "evidence_sources": self.sources,
            "evidence_claims": self.claims,
            "evidence_assumptions": self.assumptions,
            "evidence_gaps": self.gaps,
            "evidence_contradictions": self.contradictions,
        }


def read_ledgers(
    spark: SparkSession, folder: str, fmt: str = "parquet", assumptions_fmt: str | None = None
) -> Ledgers:
    """Read the five ledgers as text; the assumptions may come in another format (a JSON array).

    A JSON entry without the optional ``data_gap`` reads as NULL.
    """

    def r(name: str) -> DataFrame:
        own = assumptions_fmt if (name == "evidence_assumptions" and assumptions_fmt) else fmt
        return read_table(spark, folder, name, schemas.LEDGERS[name], own)

    return Ledgers(
        sources=r("evidence_sources"),
        claims=r("evidence_claims"),
        assumptions=r("evidence_assumptions"),
        gaps=r("evidence_gaps"),
        contradictions=r("evidence_contradictions"),
    )
