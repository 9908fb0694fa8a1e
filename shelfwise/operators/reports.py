"""Report tables: category headline numbers, top rows, the action plan per band and changed decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, as_double, exact_ratio, half_even
from shelfwise.policy import DEFAULT_POLICY, Policy


def category_kpis(matrix: DataFrame, delisted: DataFrame, promo: DataFrame, by: Sequence[str] = ("cat",)) -> DataFrame:
    """GMV, summed band SKU counts, delisted rows, promotion ROI and overall lift per category.

    Overall lift is (sum of event GMV / sum of known baseline weekly GMV - 1) x 100,
    so event-only bands count in the numerator only.
    """
    m = matrix.groupBy(*by).agg(
        as_double(F.round(F.sum(F.col("gmv").cast(MONEY)), 2)).alias("gmv"),
        F.sum("skus").cast("bigint").alias("skus"),
    )
    d = delisted.groupBy(*by).agg(F.count(F.lit(1)).alias("delisted"))
    p = promo.groupBy(*by).agg(
        F.first("promo_roi_total").alias("roi"),
        F.sum(F.col("gmv").cast(MONEY)).alias("_g"),
        F.sum(F.col("gmv_wk").cast("decimal(24,4)")).alias("_w"),
    )
    lift = half_even((exact_ratio("_g", "_w", 4) - F.lit(1)) * F.lit(100), 2)
    return (
        m.join(d, list(by), "left")
        .join(p, list(by), "left")
        .select(
            *by,
            "gmv",
            "skus",
            F.coalesce(F.col("delisted"), F.lit(0)).cast("bigint").alias("delisted"),
            "roi",
            as_double(lift).alias("lift_pct"),
        )
    )


def top_rows(df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows per group in ``order`` with their ``rank`` (1-based).

    With no group this plans as a top-k (per-partition limit then merge); per
    group, Spark limits each partition's window before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    if not by:
        return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(w))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def band_action_plan(
    matrix: DataFrame,
    grid: DataFrame,
    delisted: DataFrame,
    onboarding: DataFrame,
    promo: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per band of the matrix with the findings of every module, and the price action they allow.

    The cheapest band keeps its prices, as it draws traffic.  Any other band is
    raised only if it is undersupplied and the pricing scenarios leave room.
    """
    bands = matrix.where(F.col("cat") == policy.main_category).select("price_band", "gmv", "band_verdict")
    room = grid.select("price_band", F.col("verdict").alias("pricing_verdict")).distinct()
    listed = delisted.groupBy("price_band").agg(F.count(F.lit(1)).alias("delist_rows"), F.sum(F.col("gmv").cast(MONEY)).alias("delist_gmv"))
    invited = onboarding.groupBy(F.col("band").alias("price_band")).agg(F.count(F.lit(1)).alias("onboarding_sellers"))
    lift = promo.select("price_band", F.col("gmv_lift_pct").alias("promo_lift_pct"))
    sheet = bands
    for findings in (room, listed, invited, lift):
        sheet = sheet.join(findings, "price_band", "left")
    may_rise = (F.col("band_verdict") == "undersupplied") & (F.col("pricing_verdict") == "room_to_raise")
    return sheet.select(
        "price_band",
        "gmv",
        "band_verdict",
        "pricing_verdict",
        F.coalesce("delist_rows", F.lit(0)).cast("bigint").alias("delist_rows"),
        F.coalesce(F.col("delist_gmv").cast("double"), F.lit(0.0)).alias("delist_gmv"),
        F.coalesce("onboarding_sellers", F.lit(0)).cast("bigint").alias("onboarding_sellers"),
        "promo_lift_pct",
        F.when(F.col("price_band") == policy.band_labels[0], "hold_for_traffic").when(may_rise, "raise").otherwise("hold").alias("price_action"),
    )


#: What a decision can be about; a table that does not use a column leaves it empty.
DECISION_KEY = ("tbl", "cat", "price_band", "product_id", "seller_id")


def decisions_of(name: str, table: DataFrame, decision: str, keys: Sequence[str]) -> DataFrame:
    """The decisions of one table in a common form: ``DECISION_KEY`` and the ``value`` decided."""
    about = [F.col(c) if c in keys else F.lit("").alias(c) for c in DECISION_KEY[1:]]
    return table.select(F.lit(name).alias("tbl"), *about, F.col(decision).alias("value"))


def changed_decisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Decisions that differ between two runs, with both values; NULL where a run has no such decision."""
    both = before.withColumn("run", F.lit("before")).unionByName(after.withColumn("run", F.lit("after")))
    sides = [F.max(F.when(F.col("run") == run, F.col("value"))).alias(run) for run in ("before", "after")]
    return both.groupBy(*DECISION_KEY).agg(*sides).where("NOT before <=> after")
