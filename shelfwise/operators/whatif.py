"""What-if scenarios evaluated against band baselines.

A scenario row names a band and eight numbers: base GMV and margin (each
defaulting to the band baseline when NULL), price move, elasticity, delist
share, affected GMV share, traffic lift and discount.  Validation gives the
first failing rule; valid rows get the price effect, the delisting effect
and the promotion effect in that order, and a recommended action with a
caution flag.  The baseline has one row per band, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.policy import DEFAULT_POLICY, Policy

NUMBERS = ("B", "m", "p", "e", "delist_share", "a", "t", "d")
EVALUATION_COLUMNS = (
    "scenario_id", "price_band", "volume_factor", "base_gp", "scenario_gmv", "scenario_gp",
    "promo_gmv", "promo_gp", "gp_delta_pct", "decision", "caution",
)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def resolve_scenarios(scenarios: DataFrame, baseline: DataFrame) -> DataFrame:
    """Attach the band baseline (exact band match) and the first failing validation rule.

    ``baseline`` has ``price_band``, ``base_gmv_exact`` and ``margin_rate``.  ``reason`` is
    NULL for valid rows.
    """
    base = baseline.select(
        "price_band", F.col("base_gmv_exact").cast("double").alias("_G"), F.col("margin_rate").alias("_m")
    )
    r = scenarios.join(F.broadcast(base), "price_band", "left").select(
        "scenario_id",
        "price_band",
        F.col("_G").isNotNull().alias("_known"),
        F.coalesce(F.col("base_gmv"), F.col("_G")).alias("B"),
        F.coalesce(F.col("margin"), F.col("_m")).alias("m"),
        F.col("price_move").alias("p"),
        F.col("elasticity").alias("e"),
        "delist_share",
        F.col("affected_share").alias("a"),
        F.col("traffic_lift").alias("t"),
        F.col("discount").alias("d"),
    )
    all_finite = F.lit(True)
    for n in NUMBERS:
        all_finite = all_finite & _finite(F.col(n))
    c = F.col
    reason = (
        F.when(c("price_band").isNull() | ~c("_known"), F.lit("unknown_band"))
        .when(~all_finite, F.lit("not_finite"))
        .when(c("B") <= 0, F.lit("base"))
        .when((c("m") <= 0) | (c("m") >= 0.9), F.lit("margin"))
        .when((c("a") < 0) | (c("a") > 1), F.lit("affected_share"))
        .when((c("delist_share") < 0) | (c("delist_share") > 0.5), F.lit("delist_share"))
        .when((c("d") < 0) | (c("d") > 0.5), F.lit("discount"))
    )
    return r.withColumn("reason", reason).drop("_known")


def evaluate_scenarios(resolved: DataFrame) -> DataFrame:
    """Price, delisting and promotion effects for valid rows.

    v = max(0, 1 + e p); scenario GMV = B(1+p)v; scenario GP = Bv((1+p)-(1-m));
    promo GMV = Bv(1-a)(1+t)(1+p)(1-d); promo GP = Bv(1-a)(1+t)((1+p)(1-d)-(1-m)).
    The GP change in % is rounded to 9 decimals so float noise cannot flip a sign.
    """
    c, one = F.col, F.lit(1.0)
    v = F.greatest(F.lit(0.0), one + c("e") * c("p"))
    ok = resolved.filter(c("reason").isNull()).withColumn("volume_factor", v)
    v = c("volume_factor")
    keep = one - c("a")
    return ok.select(
        "*",
        (c("B") * c("m")).alias("base_gp"),
        (c("B") * (one + c("p")) * v).alias("scenario_gmv"),
        (c("B") * v * ((one + c("p")) - (one - c("m")))).alias("scenario_gp"),
        (c("B") * v * keep * (one + c("t")) * (one + c("p")) * (one - c("d"))).alias("promo_gmv"),
        (c("B") * v * keep * (one + c("t")) * ((one + c("p")) * (one - c("d")) - (one - c("m")))).alias("promo_gp"),
    ).withColumn(
        "gp_delta_pct", F.round((c("scenario_gp") / c("base_gp") - one) * F.lit(100.0), 9)
    ).withColumn(
        "delist_efficiency", F.when(c("a") == 0, F.lit(0.0)).otherwise(c("delist_share") / c("a"))
    )


def recommend_actions(evaluated: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First matching rule gives the decision and whether it needs caution."""
    c = F.col
    top, bottom = policy.band_labels[-1], policy.band_labels[0]
    rules = [
        ((c("price_band") == top) & (c("p") > 0) & (c("gp_delta_pct") > 0), "raise_gradually", False),
        ((c("price_band") == bottom) & (c("p") > 0), "hold_price", True),
        ((c("gp_delta_pct") < 0) | (c("promo_gp") < 0), "margin_erosion", True),
        (c("t") > 0, "favor_traffic", False),
        (c("delist_efficiency") >= 1.4, "delist_skus", False),
    ]
    decision = F.when(rules[0][0], F.lit(rules[0][1]))
    caution = F.when(rules[0][0], F.lit(rules[0][2]))
    for cond, code, careful in rules[1:]:
        decision = decision.when(cond, F.lit(code))
        caution = caution.when(cond, F.lit(careful))
    return evaluated.withColumn("decision", decision.otherwise(F.lit("pilot_first"))).withColumn(
        "caution", caution.otherwise(F.lit(True))
    )


def whatif_evaluation(scenarios: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Evaluated valid scenarios with decision and caution."""
    out = recommend_actions(evaluate_scenarios(resolve_scenarios(scenarios, baseline)), policy)
    return out.select(*EVALUATION_COLUMNS)


def scenario_rejects(scenarios: DataFrame, baseline: DataFrame) -> DataFrame:
    """Scenarios that fail validation, with the first failed rule."""
    return resolve_scenarios(scenarios, baseline).filter(F.col("reason").isNotNull()).select(
        "scenario_id", "price_band", "reason"
    )


def standard_scenarios(
    baseline: DataFrame,
    moves=(-0.1, -0.05, 0.0, 0.05, 0.1),
    elasticities=(-0.8, -1.2, -1.6),
    traffic_lifts=(0.0, 0.5, 1.98),
    discounts=(0.0, 0.02, 0.1),
    delist_share: float = 0.156,
    affected_share: float = 0.096,
) -> DataFrame:
    """A scenario grid on every band baseline (explode of literal grid rows, no join)."""
    grid = [
        F.struct(F.lit(p).alias("price_move"), F.lit(e).alias("elasticity"), F.lit(t).alias("traffic_lift"), F.lit(d).alias("discount"))
        for p in moves
        for e in elasticities
        for t in traffic_lifts
        for d in discounts
    ]
    rows = baseline.select("price_band", F.explode(F.array(*grid)).alias("_s"))
    return rows.select(
        F.concat_ws(
            "|", "price_band", F.col("_s.price_move").cast("string"), F.col("_s.elasticity").cast("string"),
            F.col("_s.traffic_lift").cast("string"), F.col("_s.discount").cast("string"),
        ).alias("scenario_id"),
        "price_band",
        F.lit(None).cast("double").alias("base_gmv"),
        F.lit(None).cast("double").alias("margin"),
        "_s.price_move",
        "_s.elasticity",
        F.lit(delist_share).alias("delist_share"),
        F.lit(affected_share).alias("affected_share"),
        "_s.traffic_lift",
        "_s.discount",
    )


def scenarios_from_baselines(baseline: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Evaluate the standard scenario grid on every band with a valid baseline."""
    scen = standard_scenarios(baseline)
    out = recommend_actions(evaluate_scenarios(resolve_scenarios(scen, baseline)), policy)
    return out.select(
        "price_band",
        F.col("p").alias("price_move"),
        F.col("e").alias("elasticity"),
        F.col("t").alias("traffic_lift"),
        F.col("d").alias("discount"),
        "promo_gmv",
        "promo_gp",
        "gp_delta_pct",
        "decision",
        "caution",
    )
