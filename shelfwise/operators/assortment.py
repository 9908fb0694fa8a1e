"""SKU scorecard, delisting and seller onboarding.

A scorecard row is one product sold by one seller in one price band.  Rows are
scored on GMV, sales velocity, review and freight burden, each min-max
normalised within the category; missing reviews and freight ratios are
imputed with the category median for scoring only.  The bottom of the score
distribution and poorly reviewed rows with enough sales are proposed for
delisting; well-reviewed sellers in undersupplied bands are proposed for
onboarding.

Category statistics (min, max, medians, the delist cutoff) are aggregated per
category and broadcast back; the number of categories is bounded by the
translation table, so this never moves scorecard rows into one task.  Exact
percentiles are cheap here: the inputs are rounded (scores to 4 decimals in
[0, 1], reviews to 2 decimals in [1, 5]), so the per-value counters stay small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import in_window, month_index
from shelfwise.functions.numeric import MONEY, as_double, exact_mean, exact_ratio, half_even, half_up
from shelfwise.policy import DEFAULT_POLICY, Policy

SKU_KEY = ("product_id", "seller_id", "price_band")
SCORECARD_COLUMNS = (
    *SKU_KEY, "items", "gmv", "avg_price", "avg_review", "freight_ratio",
    "months_active", "velocity", "score",
)
SCORE_TERMS = ("gmv", "velocity", "review", "freight")
RATIO = "decimal(27,15)"


def sku_metrics(fact: DataFrame, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Per product, seller and band: items, GMV, mean price and review, freight ratio, activity.

    Freight ratio is the mean of freight/price over rows where both are known
    and the price is not zero.  Months active counts calendar-month boundaries
    between the first and last sale, plus one.  ``gmv_exact``, ``review_total``
    and ``reviewed`` keep exact sums and counts, from which totals of any
    coarser group follow without the sales.
    """
    return _sku_columns(fact.groupBy(*by, *SKU_KEY).agg(*_sku_sums()), by)


def sku_metrics_with_totals(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``sku_metrics``, and beside them one row per category that sums its sales once more, in the same pass.

    ``is_total`` tells them apart.  A total comes from the sales themselves,
    not from the rows above it, so it can serve to check them; it also has the
    GMV of the event window.
    """
    event = F.sum(F.when(in_window("ts", policy.event_window), F.col("price").cast(MONEY)))
    sets = fact.groupingSets([["cat", *SKU_KEY], ["cat"]], "cat", *SKU_KEY)
    sums = sets.agg(*_sku_sums(), event.alias("event_gmv"), (F.grouping_id() > 0).alias("is_total"))
    return _sku_columns(sums, ("cat",), ("event_gmv", "is_total"))


def _sku_sums() -> list[Column]:
    ratio = F.try_divide(F.col("freight_value").cast(RATIO), F.nullif(F.col("price"), F.lit(0)))
    review = F.col("review_score").cast("decimal(38,18)")
    return [
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast(MONEY)).alias("gmv_exact"),
        F.count("price").alias("_n_price"),
        F.sum(review).alias("review_total"),
        F.count(review).alias("reviewed"),
        F.sum(ratio.cast("decimal(38,15)")).alias("_ratio_sum"),
        F.count(ratio).alias("_ratio_n"),
        F.min(month_index("ts")).alias("_m0"),
        F.max(month_index("ts")).alias("_m1"),
    ]


def _sku_columns(g: DataFrame, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    months = (F.col("_m1") - F.col("_m0") + 1).cast("int")
    velocity = half_even(exact_ratio(F.col("items"), months, 0), 3)
    return g.select(
        *by,
        *SKU_KEY,
        "items",
        as_double(half_up("gmv_exact", 2)).alias("gmv"),
        as_double(half_up(exact_mean("gmv_exact", "_n_price"), 2)).alias("avg_price"),
        as_double(half_up(exact_mean("review_total", "reviewed", 18, 20), 2)).alias("avg_review"),
        as_double(half_up(exact_mean("_ratio_sum", "_ratio_n", 15, 12), 3)).alias("freight_ratio"),
        months.alias("months_active"),
        as_double(velocity).alias("velocity"),
        "gmv_exact",
        "review_total",
        "reviewed",
        *keep,
    )


def impute_median(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("cat",)) -> DataFrame:
    """Add ``<col>_filled``: the value, or the group's interpolated median of non-NULL values."""
    medians = df.groupBy(*by).agg(
        *[F.percentile(F.col(c), 0.5).alias(f"_median_{c}") for c in cols]
    )
    out = df.join(F.broadcast(medians), list(by), "left")
    for c in cols:
        out = out.withColumn(f"{c}_filled", F.coalesce(F.col(c), F.col(f"_median_{c}")))
    return out.drop(*[f"_median_{c}" for c in cols])


def minmax_normalize(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("cat",), inverse: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_norm`` = (x - min) / (max - min + 1e-9) within the group; 1 minus that if inverted.

    A constant column normalises to 0 (1 when inverted).
    """
    stats = df.groupBy(*by).agg(
        *[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols]
    )
    out = df.join(F.broadcast(stats), list(by), "left")
    for c in cols:
        r = (F.col(c) - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}") + F.lit(1e-9))
        out = out.withColumn(f"{c}_norm", (F.lit(1.0) - r) if c in inverse else r)
    return out.drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def score_skus(metrics: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Weighted score of normalised GMV, velocity, review and inverted freight ratio (4 decimals)."""
    weights = {name: F.lit(policy.weight(name)) for name in SCORE_TERMS}
    return score_terms(metrics, by).select(*metrics.columns, weighted_score(weights).alias("score"))


def weighted_score(weights: Mapping[str, Column]) -> Column:
    """The score of a row with ``score_terms``, given a weight for each term."""
    gmv, velocity, review, freight = (weights[name] * F.col(f"{name}_term") for name in SCORE_TERMS)
    return as_double(half_even(gmv + velocity + review + freight, 4))


def score_terms(metrics: DataFrame, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Add what the score weighs: ``gmv_term``, ``velocity_term``, ``review_term`` and ``freight_term``.

    Imputed review and freight values exist only inside the terms; the
    stored columns keep their NULLs.  A NULL GMV gives a NULL term.

    All group statistics come from one aggregation: a column filled with its
    median has min = least(min, median) and max = greatest(max, median) when
    it has NULLs, and its plain min and max otherwise.
    """
    filled = ("avg_review", "freight_ratio")
    plain = ("gmv", "velocity")
    aggs = []
    for c in (*plain, *filled):
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    for c in filled:
        aggs += [
            F.percentile(F.col(c), 0.5).alias(f"_med_{c}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"_nulls_{c}"),
        ]
    stats = metrics.groupBy(*by).agg(*aggs)
    for c in filled:
        has_null = F.col(f"_nulls_{c}") == 1
        stats = stats.withColumn(f"_min_{c}", F.when(has_null, F.least(f"_min_{c}", f"_med_{c}")).otherwise(F.col(f"_min_{c}")))
        stats = stats.withColumn(f"_max_{c}", F.when(has_null, F.greatest(f"_max_{c}", f"_med_{c}")).otherwise(F.col(f"_max_{c}")))
    joined = metrics.join(F.broadcast(stats), list(by), "left")

    def norm(c: str, value) -> Column:
        return (value - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}") + F.lit(1e-9))

    review = F.coalesce(F.col("avg_review"), F.col("_med_avg_review"))
    freight = F.coalesce(F.col("freight_ratio"), F.col("_med_freight_ratio"))
    return joined.select(
        *metrics.columns,
        norm("gmv", F.col("gmv")).alias("gmv_term"),
        norm("velocity", F.col("velocity")).alias("velocity_term"),
        norm("avg_review", review).alias("review_term"),
        (F.lit(1.0) - norm("freight_ratio", freight)).alias("freight_term"),
    )


def sku_scorecard(fact: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Scored product-seller-band rows per group (default: per category)."""
    return score_skus(sku_metrics(fact, by), policy, by)


def poor_review_rule(policy: Policy = DEFAULT_POLICY):
    return (F.col("avg_review") < F.lit(policy.review_floor)) & (
        F.col("items") >= F.lit(policy.review_min_items)
    )


def delist_reasons(scorecard: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Every scorecard row with the ``reason`` to delist it, NULL for rows to keep.

    Rows go at or below the group's score quantile, or if poorly reviewed with
    enough items.  The quantile interpolates between order statistics and ties
    at the cutoff are listed.  When both rules hold the reason is ``poor_reviews``.
    """
    cutoffs = scorecard.groupBy(*by).agg(
        F.percentile(F.col("score"), policy.delist_percentile).alias("_cutoff")
    )
    reason = F.when(poor_review_rule(policy), "poor_reviews").when(F.col("score") <= F.col("_cutoff"), "bottom_score")
    return scorecard.join(F.broadcast(cutoffs), list(by), "left").withColumn("reason", reason).drop("_cutoff")


def delist(scorecard: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """The rows to delist, each with its reason (see ``delist_reasons``)."""
    return delist_reasons(scorecard, policy, by).where("reason IS NOT NULL")


def delist_backtest(judged: DataFrame, later: DataFrame) -> DataFrame:
    """How rows that were listed (by reason) and rows that were kept sold afterwards.

    ``judged`` holds a scorecard of past sales with a ``reason``, ``later`` the
    fact rows since then.  Later sales are summed per product, seller and band
    before they meet the scorecard; those without a scorecard row are left out.
    """
    review = F.col("review_score").cast("decimal(38,18)")
    sold = later.groupBy(*SKU_KEY).agg(
        F.count(F.lit(1)).alias("later_items"),
        F.sum(F.col("price").cast(MONEY)).alias("later_gmv"),
        F.sum(review).alias("review_total"),
        F.count(review).alias("reviewed"),
    )
    return (
        judged.select(*SKU_KEY, F.coalesce("reason", F.lit("kept")).alias("outcome"), "gmv_exact")
        .join(sold, list(SKU_KEY), "left")
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("sku_rows"),
            as_double(F.sum("gmv_exact")).alias("past_gmv"),
            F.count("later_items").alias("still_selling"),
            F.coalesce(F.sum("later_items"), F.lit(0)).alias("later_items"),
            F.coalesce(as_double(F.sum("later_gmv")), F.lit(0.0)).alias("later_gmv"),
            as_double(exact_mean(F.sum("review_total"), F.sum("reviewed"), 18, 20)).alias("later_review"),
        )
    )


def onboarding_candidates(
    scorecard: DataFrame,
    matrix: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    by: Sequence[str] = ("cat",),
) -> DataFrame:
    """Per group, the top sellers by GMV among well-reviewed rows in undersupplied bands.

    A seller's band is the band of its best-scoring row (ties to the lower
    product id, then the lower band code).  GMV ties go to the lower seller
    id.  ``gmv_exact`` and ``rank`` are kept for reports.  The top-k filter is
    a window rank, which Spark limits per partition before the shuffle.
    """
    gaps = matrix.filter(F.col("band_verdict") == "undersupplied").select(*by, "price_band")
    rows = scorecard.join(F.broadcast(gaps), [*by, "price_band"], "left_semi").filter(
        F.col("avg_review") >= F.lit(policy.onboarding_review_floor)
    )
    best = F.struct(
        F.coalesce(-F.col("score"), F.lit(float("inf"))), F.col("product_id"), F.col("price_band")
    )
    sellers = rows.groupBy(*by, "seller_id").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum(F.col("gmv").cast(MONEY)).alias("gmv_exact"),
        F.sum(F.col("avg_review").cast("decimal(10,2)")).alias("_review_sum"),
        F.count("avg_review").alias("_review_n"),
        F.min_by(F.col("price_band"), best).alias("band"),
    )
    order = Window.partitionBy(*by).orderBy(F.col("gmv_exact").desc_nulls_last(), F.col("seller_id"))
    return (
        sellers.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= policy.onboarding_limit)
        .select(
            *by,
            "rank",
            "seller_id",
            "skus",
            as_double(half_even("gmv_exact", 2)).alias("gmv"),
            as_double(half_even(exact_mean("_review_sum", "_review_n", 2, 10), 2)).alias("avg_review"),
            "band",
            F.lit("expand_assortment").alias("action"),
            "gmv_exact",
        )
    )


def seller_scorecard(scorecard: DataFrame, delisted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll scorecard rows up to sellers: rows, GMV, GMV-weighted score, delisted rows and share."""
    known = F.col("gmv").isNotNull() & F.col("score").isNotNull()
    gmv = F.col("gmv").cast(MONEY)
    sellers = scorecard.groupBy(*by, "seller_id").agg(
        F.count(F.lit(1)).alias("sku_rows"),
        F.sum(gmv).alias("_gmv"),
        F.sum(F.when(known, F.col("gmv") * F.col("score"))).alias("_gs"),
        F.sum(F.when(known, gmv)).alias("_g"),
    )
    dl = delisted.groupBy(*by, "seller_id").agg(F.count(F.lit(1)).alias("delisted_rows"))
    return sellers.join(dl, [*by, "seller_id"], "left").select(
        *by,
        "seller_id",
        "sku_rows",
        as_double("_gmv").alias("gmv"),
        F.try_divide(F.col("_gs"), F.nullif(F.col("_g").cast("double"), F.lit(0.0))).alias("weighted_score"),
        F.coalesce(F.col("delisted_rows"), F.lit(0)).cast("bigint").alias("delisted_rows"),
        (F.coalesce(F.col("delisted_rows"), F.lit(0)) / F.col("sku_rows")).alias("delisted_share"),
    )


def delist_impact_shares(scorecard: DataFrame, delisted: DataFrame) -> DataFrame:
    """Share of scorecard rows and GMV the delist list removes, per band and overall ('all')."""
    flagged = scorecard.join(
        delisted.select(*SKU_KEY).distinct().withColumn("_d", F.lit(1)), list(SKU_KEY), "left"
    )
    gmv = F.col("gmv").cast(MONEY)
    agg = flagged.rollup("price_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_d").alias("delisted"),
        F.sum(F.when(F.col("_d").isNotNull(), gmv)).alias("_dg"),
        F.sum(gmv).alias("_g"),
        F.grouping("price_band").alias("_level"),
    )
    return agg.select(
        F.when(F.col("_level") == 1, F.lit("all")).otherwise(F.col("price_band")).alias("price_band"),
        "rows",
        "delisted",
        as_double(half_even(exact_ratio(F.col("delisted"), F.col("rows"), 0), 4)).alias("sku_share"),
        as_double(half_even(exact_ratio(F.coalesce(F.col("_dg"), F.lit(0)), F.nullif(F.col("_g"), F.lit(0)), 2), 4)).alias("gmv_share"),
    )


def delist_onboarding_overlap(onboarding: DataFrame, delisted: DataFrame) -> DataFrame:
    """Onboarding sellers that also have delist rows, with those rows' count, poor-review count and GMV."""
    dl = delisted.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delisted_rows"),
        F.count(F.when(F.col("reason") == "poor_reviews", 1)).alias("poor_review_rows"),
        as_double(F.sum(F.col("gmv").cast(MONEY))).alias("delisted_gmv"),
    )
    return onboarding.select("seller_id").join(dl, "seller_id")
