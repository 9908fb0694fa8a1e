"""Price-band structure: how supply (products) and demand (GMV) spread over bands.

Per category and band the matrix counts distinct products, items, GMV and
the mean review, then compares each band's share of the category's GMV with
its share of the category's products.  A ratio well above 1 means few
products carry much of the revenue (undersupplied); well below 1 means a
crowded band (oversupplied).

Category totals come from the aggregated matrix (a handful of rows per
category), so the window over ``cat`` never sees fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, as_double, exact_avg, exact_mean, exact_ratio, half_even, half_up
from shelfwise.policy import DEFAULT_POLICY, Policy

MATRIX_COLUMNS = (
    "cat", "price_band", "skus", "items", "gmv", "avg_review",
    "sku_share", "gmv_share", "gap_ratio", "band_verdict",
)


def band_metrics(fact: DataFrame, by: Sequence[str] = ("cat", "price_band")) -> DataFrame:
    """Distinct products, items, exact GMV and the 2-decimal mean review per group.

    ``gmv_exact`` keeps the decimal sum for later shares; ``gmv`` and
    ``avg_review`` are rounded half away from zero.
    """
    agg = fact.groupBy(*by).agg(
        F.count_distinct("product_id").alias("skus"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast(MONEY)).alias("gmv_exact"),
        exact_avg("review_score").alias("_review_mean"),
    )
    return _metric_columns(agg, by)


def band_metrics_from_skus(skus: DataFrame, by: Sequence[str] = ("cat", "price_band")) -> DataFrame:
    """``band_metrics`` from SKU rows, which are far fewer than the sales behind them."""
    agg = skus.groupBy(*by).agg(
        F.count_distinct("product_id").alias("skus"),
        F.sum("items").alias("items"),
        F.sum("gmv_exact").cast("decimal(32,2)").alias("gmv_exact"),
        exact_mean(F.sum("review_total"), F.sum("reviewed"), 18, 20).alias("_review_mean"),
    )
    return _metric_columns(agg, by)


def _metric_columns(agg: DataFrame, by: Sequence[str]) -> DataFrame:
    return agg.select(
        *by,
        "skus",
        "items",
        "gmv_exact",
        as_double(half_up("gmv_exact", 2)).alias("gmv"),
        as_double(half_up("_review_mean", 2)).alias("avg_review"),
    )


def band_shares(metrics: DataFrame, within: Sequence[str] = ("cat",)) -> DataFrame:
    """SKU and GMV shares of the group (4 decimals) and their ratio (2 decimals).

    Shares and ratio are rounded half to even on the decimal value; the ratio
    is taken from the rounded shares and is NULL when the SKU share is 0.
    """
    w = Window.partitionBy(*within)
    gmv = half_up("gmv_exact", 2)
    sku_share = half_even(exact_ratio(F.col("skus"), F.sum("skus").over(w), 0), 4)
    gmv_share = half_even(exact_ratio(gmv, F.sum(gmv).over(w), 2), 4)
    shares = metrics.select("*", sku_share.alias("_sku_share"), gmv_share.alias("_gmv_share"))
    gap = half_even(exact_ratio("_gmv_share", "_sku_share", 4, 8), 2)
    return shares.select(
        *metrics.columns,
        as_double("_sku_share").alias("sku_share"),
        as_double("_gmv_share").alias("gmv_share"),
        as_double(gap).alias("gap_ratio"),
    )


def band_verdicts(shares: DataFrame, threshold: float = DEFAULT_POLICY.gap_threshold) -> DataFrame:
    """undersupplied above the threshold (or GMV without products), oversupplied below its reciprocal."""
    ratio = F.col("gap_ratio")
    verdict = (
        F.when(ratio > F.lit(threshold), F.lit("undersupplied"))
        .when((F.col("sku_share") == 0) & (F.col("gmv_share") > 0), F.lit("undersupplied"))
        .when(ratio < F.lit(1.0 / threshold), F.lit("oversupplied"))
        .otherwise(F.lit("balanced"))
    )
    return shares.withColumn("band_verdict", verdict)


def band_matrix(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Band matrix per category."""
    return _matrix(band_metrics(fact), policy)


def band_matrix_from_skus(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Band matrix per category from SKU rows."""
    return _matrix(band_metrics_from_skus(skus), policy)


def _matrix(metrics: DataFrame, policy: Policy) -> DataFrame:
    return band_verdicts(band_shares(metrics), policy.gap_threshold).select(*MATRIX_COLUMNS)
