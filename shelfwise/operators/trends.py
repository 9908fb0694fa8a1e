"""Catalogue-wide breakdowns of the fact: time series, roll-ups and alternative bandings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.bands import band_rank
from shelfwise.functions.calendar import week_start
from shelfwise.functions.numeric import MONEY, as_double, exact_avg, exact_mean, half_up
from shelfwise.operators.bands import band_shares, band_verdicts
from shelfwise.policy import DEFAULT_POLICY, Policy



def seller_band_summary(fact: DataFrame) -> DataFrame:
    """Per category, seller and band: products, units, GMV (2 decimals) and mean review."""
    return fact.groupBy("cat", "seller_id", "price_band").agg(
        F.count_distinct("product_id").alias("skus"),
        F.count(F.lit(1)).alias("items"),
        as_double(half_up(F.sum(F.col("price")), 2)).alias("gmv"),
        as_double(half_up(exact_avg("review_score"), 2)).alias("avg_review"),
    )


def multi_band_products(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Products sold in two or more bands, with the bands in price order.

    The band set of a product holds at most one entry per band, so collecting
    it is bounded.
    """
    g = fact.groupBy("cat", "product_id").agg(
        F.collect_set("price_band").alias("_bands"),
        F.count(F.lit(1)).alias("items"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    ordered = F.array_sort(
        F.transform("_bands", lambda b: F.struct(band_rank(b, policy).alias("r"), b.alias("b")))
    )
    return g.filter(F.size("_bands") >= 2).select(
        "cat",
        "product_id",
        F.size("_bands").cast("int").alias("bands"),
        F.transform(ordered, lambda s: s["b"]).alias("band_list"),
        "items",
        "min_price",
        "max_price",
    )


def monthly_band_gmv(fact: DataFrame) -> DataFrame:
    """Items, exact GMV and distinct orders per category, calendar month and band."""
    return fact.groupBy("cat", F.trunc(F.col("ts").cast("date"), "month").alias("month"), "price_band").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(F.col("price")), F.lit(0).cast(MONEY)).alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
    )


def weekly_category_gmv_change(fact: DataFrame) -> DataFrame:
    """Weekly GMV per category (weeks start Monday) with week-over-week change and trailing 4-week mean.

    Weeks without sales between a category's first and last week count as 0:
    each week also stands for the empty ones up to the next, so the window
    functions see consecutive weeks and the sales are read once.
    """
    weekly = fact.groupBy("cat", week_start("ts").alias("week_start")).agg(
        F.coalesce(F.sum(F.col("price")), F.lit(0).cast(MONEY)).alias("_gmv")
    )
    w = Window.partitionBy("cat").orderBy("week_start")
    last = F.coalesce(F.date_sub(F.lead("week_start").over(w), 7), F.col("week_start"))
    weeks = weekly.withColumn("_last", last).select(
        "cat", "_gmv", F.posexplode(F.sequence("week_start", "_last", F.expr("INTERVAL 7 DAYS"))).alias("_gap", "week_start")
    )
    filled = weeks.withColumn("_gmv", F.when(F.col("_gap") == 0, F.col("_gmv")).otherwise(F.lit(0).cast(MONEY)))
    prev = F.lag("_gmv").over(w)
    latest = w.rowsBetween(-3, 0)
    return filled.select(
        "cat",
        "week_start",
        as_double("_gmv").alias("gmv"),
        as_double(prev).alias("prev_gmv"),
        ((F.try_divide(F.col("_gmv").cast("double"), F.nullif(prev.cast("double"), F.lit(0.0))) - F.lit(1.0)) * F.lit(100.0)).alias("wow_pct"),
        as_double(exact_mean(F.sum("_gmv").over(latest), F.count("_gmv").over(latest))).alias("trailing_4w"),
    )


def band_gmv_rollup(fact: DataFrame) -> DataFrame:
    """Items, GMV and distinct products per band, per category and in total (a ROLLUP)."""
    agg = fact.rollup("cat", "price_band").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(F.col("price")), F.lit(0).cast(MONEY)).alias("gmv"),
        F.count_distinct("product_id").alias("skus"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "band").when(F.col("_gid") == 1, "cat").otherwise("total")
    return agg.select(level.alias("level"), "cat", "price_band", "items", "gmv", "skus")


def band_verdict_history(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The band matrix rules applied to each calendar quarter's rows alone."""
    q = fact.withColumn("quarter", F.trunc(F.col("ts").cast("date"), "quarter"))
    metrics = q.groupBy("cat", "quarter", "price_band").agg(
        F.count_distinct("product_id").alias("skus"),
        F.sum(F.col("price")).alias("gmv_exact"),
    ).withColumn("gmv", as_double(half_up("gmv_exact", 2)))
    out = band_verdicts(band_shares(metrics, ("cat", "quarter")), policy.gap_threshold)
    return out.select(
        "cat", "quarter", "price_band", "skus", "gmv", "sku_share", "gmv_share", "gap_ratio", "band_verdict"
    )


def product_daily_price_changes(fact: DataFrame) -> DataFrame:
    """Days on which a product's mean selling price differs from its previous selling day.

    A product's window holds one row per selling day, bounded by the calendar.
    """
    daily = (
        fact.filter(F.col("price").isNotNull())
        .groupBy("product_id", F.to_date("ts").alias("day"))
        .agg(exact_mean(F.sum(F.col("price")), F.count(F.lit(1))).alias("_p"))
    )
    w = Window.partitionBy("product_id").orderBy("day")
    prev_p, prev_d = F.lag("_p").over(w), F.lag("day").over(w)
    return (
        daily.select("product_id", "day", prev_d.alias("prev_day"), prev_p.alias("_q"), "_p")
        .filter(F.col("_q").isNotNull() & (F.col("_p") != F.col("_q")))
        .select(
            "product_id",
            "day",
            "prev_day",
            as_double("_q").alias("prev_price"),
            as_double("_p").alias("day_price"),
            ((F.try_divide(F.col("_p").cast("double"), F.nullif(F.col("_q").cast("double"), F.lit(0.0))) - F.lit(1.0)) * F.lit(100.0)).alias("change_pct"),
        )
    )


def review_score_distribution(fact: DataFrame) -> DataFrame:
    """Items per rounded review score (NULL kept) within each category and band, with the share."""
    g = fact.groupBy("cat", "price_band", F.round("review_score", 0).cast("int").alias("score")).agg(
        F.count(F.lit(1)).alias("items")
    )
    w = Window.partitionBy("cat", "price_band")
    return g.withColumn("share", F.col("items") / F.sum("items").over(w))


def product_price_counts(fact: DataFrame) -> DataFrame:
    """How often each product was sold at each price."""
    return fact.where("price IS NOT NULL").groupBy("cat", "product_id", "price").agg(F.count(F.lit(1)).alias("n"))


def quantile_price_bands(priced: DataFrame) -> DataFrame:
    """Per category, quartile price edges (interpolated) and each quartile band's items, products and GMV.

    ``priced`` comes from ``product_price_counts`` and is read twice.  The exact percentile keeps one counter per distinct price of a category;
    prices have two decimals, so that is bounded by the price range.
    """
    edges = priced.groupBy("cat").agg(
        F.percentile(F.col("price").cast("double"), [0.25, 0.5, 0.75], F.col("n")).alias("_q")
    )
    p = F.col("price").cast("double")
    q1, q2, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    band = F.when(p < q1, 1).when(p < q2, 2).when(p < q3, 3).otherwise(4)
    banded = priced.join(F.broadcast(edges), "cat").withColumn("band", band)
    lower = F.when(F.col("band") == 2, q1).when(F.col("band") == 3, q2).when(F.col("band") == 4, q3)
    upper = F.when(F.col("band") == 1, q1).when(F.col("band") == 2, q2).when(F.col("band") == 3, q3)
    return banded.groupBy("cat", "band").agg(
        F.first(lower).alias("lower_edge"),
        F.first(upper).alias("upper_edge"),
        F.sum("n").alias("items"),
        F.count_distinct("product_id").alias("skus"),
        F.sum(F.col("price") * F.col("n")).cast(MONEY).alias("gmv"),
    ).select("cat", F.col("band").cast("int"), "lower_edge", "upper_edge", "items", "skus", "gmv")


def log_price_bands(fact: DataFrame, per_decade: int = 4) -> DataFrame:
    """Logarithmic bands, ``per_decade`` per factor of ten; NULL or zero prices form one NULL group."""
    p = F.col("price").cast("double")
    k = F.when(p > 0, F.floor(F.lit(per_decade) * F.log10(p))).cast("int")
    g = fact.withColumn("k", k).groupBy("cat", "k").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("product_id").alias("skus"),
        F.coalesce(F.sum(F.col("price")), F.lit(0).cast(MONEY)).alias("gmv"),
    )
    return g.select(
        "cat",
        "k",
        F.pow(F.lit(10.0), F.col("k") / F.lit(per_decade)).alias("lower"),
        F.pow(F.lit(10.0), (F.col("k") + 1) / F.lit(per_decade)).alias("upper"),
        "items",
        "skus",
        "gmv",
    )

