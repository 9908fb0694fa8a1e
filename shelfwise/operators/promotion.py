"""Promotion review: the event week against a baseline of ordinary weeks.

Event and baseline measures come from one pass over the fact rows in either
window (the time filter reaches the scan), using conditional aggregates.
The discount cost is the event-week price cut on products sold in both
windows: (mean baseline price - mean event price) x event units, over
products that were cheaper in the event.  ROI is total incremental gross
profit over that cost, infinite when nothing was discounted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import in_window
from shelfwise.functions.numeric import MONEY, as_double, exact_mean, exact_ratio, half_even
from shelfwise.operators.pricing import RATE, band_margin_lookup
from shelfwise.policy import DEFAULT_POLICY, Policy

REVIEW_COLUMNS = (
    "price_band", "items", "gmv", "orders", "items_wk", "gmv_wk", "orders_wk",
    "assumed_margin_rate", "gmv_lift_pct", "incr_gmv", "incr_gp", "promo_roi_total",
)


def _pct_change(new, old):
    """(new / old - 1) x 100 in double precision, NULL when old is 0 or NULL."""
    return (F.try_divide(new.cast("double"), F.nullif(old.cast("double"), F.lit(0.0))) - F.lit(1.0)) * F.lit(100.0)


def review_window_rows(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fact's rows of the event and baseline windows: all that a promotion review reads."""
    return fact.filter(in_window("ts", policy.event_window) | in_window("ts", policy.baseline_window))


def _windows(fact: DataFrame, policy: Policy) -> DataFrame:
    ev = in_window("ts", policy.event_window)
    bl = in_window("ts", policy.baseline_window)
    return review_window_rows(fact, policy).select("*", ev.alias("_event"), bl.alias("_base"))


def window_totals(fact: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat", "price_band")) -> DataFrame:
    """Items, exact GMV and distinct orders per group in the event and the baseline windows.

    Rows are summed per order first, so orders are counted without comparing them again.
    Event totals are not divided; baseline totals are divided by the
    configured number of periods and are NULL when the group has no baseline
    rows.  Groups with baseline rows only are kept with zero event items.
    """
    w = _windows(fact, policy)
    price = F.col("price").cast(MONEY)
    periods = F.lit(policy.baseline_periods)
    per_order = w.groupBy(*by, "order_id").agg(
        F.count_if("_event").alias("_items"),
        F.sum(F.when(F.col("_event"), price)).alias("_gmv"),
        F.count_if("_base").alias("_b_items"),
        F.sum(F.when(F.col("_base"), price)).alias("_b_gmv"),
    )
    agg = per_order.groupBy(*by).agg(
        F.sum("_items").alias("items"),
        F.sum("_gmv").cast("decimal(32,2)").alias("gmv_exact"),
        F.count_if(F.col("_items") > 0).alias("orders"),
        F.sum("_b_items").alias("_b_items"),
        F.sum("_b_gmv").cast("decimal(32,2)").alias("_b_gmv"),
        F.count_if(F.col("_b_items") > 0).alias("_b_orders"),
    )
    has_base = F.col("_b_items") > 0
    return agg.select(
        *by,
        "items",
        "gmv_exact",
        "orders",
        F.when(has_base, F.col("_b_items") / periods).alias("items_wk"),
        F.when(has_base, F.col("_b_gmv") / F.lit(policy.baseline_periods).cast("decimal(10,4)")).alias("gmv_wk_exact"),
        F.when(has_base, F.col("_b_orders") / periods).alias("orders_wk"),
    )


def discount_by_product(fact: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Per product sold in both windows: mean event and baseline price, event units and discount cost.

    Products match on product id only (any seller or band).  Means skip NULL
    prices; the cost is 0 unless the event mean is below the baseline mean.
    """
    w = _windows(fact, policy)
    price = F.col("price").cast(MONEY)
    per = w.groupBy(*by, "product_id").agg(
        F.sum(F.when(F.col("_event"), price)).alias("_e_sum"),
        F.count(F.when(F.col("_event"), price)).alias("_e_n"),
        F.count(F.when(F.col("_event"), 1)).alias("event_units"),
        F.sum(F.when(F.col("_base"), price)).alias("_b_sum"),
        F.count(F.when(F.col("_base"), price)).alias("_b_n"),
        F.count(F.when(F.col("_base"), 1)).alias("_b_rows"),
    ).filter((F.col("event_units") > 0) & (F.col("_b_rows") > 0))
    e_mean = exact_mean("_e_sum", "_e_n")
    b_mean = exact_mean("_b_sum", "_b_n")
    cheaper = e_mean < b_mean
    # These types leave the product 16 decimals; by default Spark would cut it to 6.
    cut = (b_mean - e_mean).cast("decimal(26,16)") * F.col("event_units").cast("decimal(11,0)")
    discount = F.when(cheaper, cut).otherwise(F.lit(0)).cast("decimal(38,16)")
    return per.select(
        *by,
        "product_id",
        as_double(e_mean).alias("event_price"),
        as_double(b_mean).alias("base_price"),
        "event_units",
        cheaper.alias("cheaper"),
        discount.alias("discount_exact"),
        as_double(discount).alias("discount_cost"),
    )


def discount_cost(fact: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Total discount cost per group; groups without a matched product are absent (cost 0)."""
    return discount_by_product(fact, policy, by).groupBy(*by).agg(F.sum("discount_exact").alias("discount_exact"))


def promo_review(
    fact: DataFrame, margins: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)
) -> DataFrame:
    """Per group and band with event rows: lift, incremental GMV and GP, and the group's ROI.

    Lift is (gmv / gmv_wk - 1) x 100 (1 decimal); incremental GMV is rounded to
    2 decimals before it is multiplied by the band margin (2 decimals, half to
    even).  A band without baseline gets NULL lift and is left out of the GP
    total.  ROI = total incremental GP / discount cost, +Infinity at zero cost.
    """
    totals = window_totals(fact, policy, (*by, "price_band")).filter(F.col("items") > 0)
    lookup = band_margin_lookup(margins, policy).select("price_band", "assumed_margin_rate")
    joined = totals.join(F.broadcast(lookup), "price_band")
    m = F.col("assumed_margin_rate").cast(RATE)
    incr_gmv = half_even(F.col("gmv_exact") - F.col("gmv_wk_exact"), 2)
    lift = half_even((exact_ratio("gmv_exact", F.nullif(F.col("gmv_wk_exact"), F.lit(0)), 4) - F.lit(1)) * F.lit(100), 1)
    rows = joined.select(
        *by,
        "price_band",
        "items",
        "gmv_exact",
        "orders",
        "items_wk",
        "gmv_wk_exact",
        "orders_wk",
        "assumed_margin_rate",
        lift.alias("_lift"),
        incr_gmv.alias("_incr_gmv"),
        half_even(incr_gmv * m, 2).alias("_incr_gp"),
    )
    gp_total = rows.groupBy(*by).agg(F.coalesce(F.sum("_incr_gp"), F.lit(0)).alias("_gp_total"))
    cost = discount_cost(fact, policy, by)
    roi = gp_total.join(cost, list(by), "left").select(
        *by,
        F.when(
            F.coalesce(F.col("discount_exact"), F.lit(0)) > 0,
            as_double(half_even(exact_ratio("_gp_total", "discount_exact", 12), 2)),
        )
        .otherwise(F.lit(float("inf")))
        .alias("promo_roi_total"),
    )
    return (
        rows.join(F.broadcast(roi), list(by), "left")
        .select(
            *by,
            "price_band",
            "items",
            as_double("gmv_exact").alias("gmv"),
            "orders",
            "items_wk",
            as_double("gmv_wk_exact").alias("gmv_wk"),
            "orders_wk",
            "assumed_margin_rate",
            as_double("_lift").alias("gmv_lift_pct"),
            as_double("_incr_gmv").alias("incr_gmv"),
            as_double("_incr_gp").alias("incr_gp"),
            "promo_roi_total",
            "gmv_exact",
            "gmv_wk_exact",
        )
    )


def promo_daily_curve(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily GMV and items of each band in the event week beside the baseline's mean daily GMV.

    Every event day appears for every band with event or baseline rows.
    """
    w = _windows(fact, policy)
    base_days = (policy.baseline_window[1] - policy.baseline_window[0]).days
    price = F.col("price").cast(MONEY)
    daily = (
        w.filter(F.col("_event"))
        .groupBy("price_band", F.to_date("ts").alias("day"))
        .agg(F.sum(price).alias("_gmv"), F.count(F.lit(1)).alias("items"))
    )
    base = w.groupBy("price_band").agg(F.sum(F.when(F.col("_base"), price)).alias("_b"))
    start, end = policy.event_start, policy.event_end
    grid = base.select(
        "price_band",
        exact_mean(F.coalesce(F.col("_b"), F.lit(0)), F.lit(base_days)).alias("_base_daily"),
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"),
    )
    out = grid.join(daily, ["price_band", "day"], "left")
    gmv = F.coalesce(F.col("_gmv"), F.lit(0))
    return out.select(
        "day",
        "price_band",
        as_double(gmv).alias("gmv"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        as_double("_base_daily").alias("base_daily_gmv"),
        F.try_divide(gmv.cast("double"), F.nullif(F.col("_base_daily").cast("double"), F.lit(0.0))).alias("index"),
    )


def promo_review_by_seller(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per seller with event or baseline rows: event GMV and items, baseline weekly GMV, increment, lift."""
    w = _windows(fact, policy)
    price = F.col("price").cast(MONEY)
    agg = w.groupBy("seller_id").agg(
        F.coalesce(F.sum(F.when(F.col("_event"), price)), F.lit(0)).alias("_e"),
        F.count(F.when(F.col("_event"), 1)).alias("event_items"),
        F.coalesce(F.sum(F.when(F.col("_base"), price)), F.lit(0)).alias("_b"),
    )
    wk = F.col("_b") / F.lit(policy.baseline_periods).cast("decimal(10,4)")
    return agg.select(
        "seller_id",
        as_double("_e").alias("event_gmv"),
        "event_items",
        as_double(wk).alias("gmv_wk"),
        as_double(F.col("_e") - wk).alias("incr_gmv"),
        _pct_change(F.col("_e"), wk).alias("lift_pct"),
    )


def event_year_over_year(
    fact: DataFrame, this_week: tuple, last_week: tuple, by: Sequence[str] = ("cat", "price_band")
) -> DataFrame:
    """Items and GMV of the event week against the same week a year earlier, with the change in %."""
    now, before = in_window("ts", this_week), in_window("ts", last_week)
    price = F.col("price").cast(MONEY)
    agg = fact.filter(now | before).groupBy(*by).agg(
        F.count(F.when(now, 1)).alias("items_2017"),
        F.coalesce(F.sum(F.when(now, price)), F.lit(0)).alias("_g1"),
        F.count(F.when(before, 1)).alias("items_2016"),
        F.coalesce(F.sum(F.when(before, price)), F.lit(0)).alias("_g0"),
    )
    return agg.select(
        *by,
        "items_2017",
        as_double("_g1").alias("gmv_2017"),
        "items_2016",
        as_double("_g0").alias("gmv_2016"),
        _pct_change(F.col("_g1"), F.col("_g0")).alias("yoy_pct"),
    )
