"""What delisting a product leads to: who takes its place, and whether other weights would spare it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY
from shelfwise.operators.assortment import SCORE_TERMS, SKU_KEY, poor_review_rule, score_terms, weighted_score
from shelfwise.policy import DEFAULT_POLICY, Policy


def delist_replacements(judged: DataFrame, by: Sequence[str] = ("cat",)) -> DataFrame:
    """For every listed row, the kept offer of its group and band with the nearest mean price.

    ``judged`` is a scorecard with a ``reason`` to delist, NULL for kept rows.
    Of equally near offers the higher score wins, then the lower product and
    seller id.  A listed row without a price, or without any kept offer in its
    band, stays with NULLs.

    Offers are first reduced to the best one per price.  The search then walks
    over the distinct prices of a band, up and down, and never over its rows.
    """
    group = [*by, "price_band"]
    best_first = F.struct((-F.col("score")).alias("low_score"), "product_id", "seller_id", "avg_price", "score")
    kept = F.col("reason").isNull() & F.col("score").isNotNull()
    prices = (
        judged.where("avg_price IS NOT NULL")
        .groupBy(*group, F.col("avg_price").cast(MONEY).alias("price"))
        .agg(F.min(F.when(kept, best_first)).alias("offer"))
    )
    band = Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.last("offer", ignorenulls=True).over(band.orderBy("price"))
    above = F.last("offer", ignorenulls=True).over(band.orderBy(F.desc("price")))
    near = prices.select(*group, "price", below.alias("below"), above.alias("above")).select(
        *group, "price", F.least(_at_distance("below"), _at_distance("above")).alias("near")
    )
    listed = judged.where("reason IS NOT NULL").withColumn("price", F.col("avg_price").cast(MONEY))
    return listed.join(near, [*group, "price"], "left").select(
        *by,
        *SKU_KEY,
        "avg_price",
        F.col("near.offer.product_id").alias("new_product_id"),
        F.col("near.offer.seller_id").alias("new_seller_id"),
        F.col("near.offer.avg_price").alias("new_avg_price"),
        F.col("near.offer.score").alias("new_score"),
    )


def _at_distance(offer: str) -> Column:
    """The offer behind its distance in price, so that the least of several is the nearest; NULL if there is none."""
    distance = F.abs(F.col(f"{offer}.avg_price").cast(MONEY) - F.col("price"))
    return F.when(F.col(offer).isNotNull(), F.struct(distance.alias("distance"), F.col(offer).alias("offer")))


def weight_trials(steps: int = 10) -> list[dict[str, float]]:
    """Every choice of scoring weights that are positive multiples of 1/``steps`` and add up to 1."""
    parts = product(range(1, steps), repeat=len(SCORE_TERMS))
    return [{n: p / steps for n, p in zip(SCORE_TERMS, chosen)} for chosen in parts if sum(chosen) == steps]


def delist_weight_sensitivity(
    metrics: DataFrame, policy: Policy = DEFAULT_POLICY, steps: int = 10, by: Sequence[str] = ("cat",)
) -> DataFrame:
    """How many of the ``weight_trials`` list each SKU row, beside its reason under the policy's own weights.

    Every trial scores all rows and takes its own cutoff per group.  Scores
    have four decimals, so rows are counted per score before they are
    shuffled, and the cutoffs follow from these counts.
    """
    trials = [dict(policy.weights), *weight_trials(steps)]
    weights = F.array(*(F.struct(*(F.lit(t[n]).alias(n) for n in SCORE_TERMS)) for t in trials))
    scores = F.transform(weights, lambda w: weighted_score({n: w[n] for n in SCORE_TERMS}))
    scored = score_terms(metrics, by).select(
        *by, *SKU_KEY, F.coalesce(poor_review_rule(policy), F.lit(False)).alias("poor"), scores.alias("scores")
    )
    counts = scored.select(*by, F.posexplode("scores").alias("trial", "score")).groupBy(*by, "trial", "score").count()
    cutoffs = (
        counts.groupBy(*by, "trial")
        .agg(F.percentile("score", F.lit(policy.delist_percentile), F.col("count")).alias("cutoff"))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct("trial", "cutoff")))["cutoff"].alias("cutoffs"))
    )
    low = F.zip_with("scores", "cutoffs", lambda score, cutoff: F.coalesce(score <= cutoff, F.lit(False)))
    judged = scored.join(F.broadcast(cutoffs), list(by)).withColumn("low", low)
    listed = F.size(F.filter(F.slice("low", 2, len(trials) - 1), lambda is_low: is_low))
    return judged.select(
        *by,
        *SKU_KEY,
        F.when(F.col("poor"), len(trials) - 1).otherwise(listed).cast("bigint").alias("times_listed"),
        F.when(F.col("poor"), "poor_reviews").when(F.col("low")[0], "bottom_score").alias("standard_reason"),
    )
