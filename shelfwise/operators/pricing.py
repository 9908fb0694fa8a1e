"""Margins, the pricing grid and price-move analysis.

Margins are assumptions per band, keyed by the band the margin row's lower
price bound falls in (the label text is free).  The grid applies each price
move p and elasticity e to a band's GMV G at margin m with a linear volume
response v = 1 + e*p: new GMV = G(1+p)v and new gross profit = G((1+p)-(1-m))v,
unit cost held fixed.  Scenario rows are produced by exploding a literal
array of (move, elasticity) pairs on the per-band baselines, so no join is
needed and the grid stays attached to its band.  Arithmetic is decimal, so
exact ties round the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.bands import price_band
from shelfwise.functions.numeric import MONEY, as_double, exact_ratio, half_even
from shelfwise.policy import DEFAULT_POLICY, Policy

RATE = "decimal(10,6)"
GRID_COLUMNS = (
    "price_band", "price_move", "elasticity", "base_gmv", "base_gp",
    "gmv_chg_pct", "gp_chg_pct", "verdict",
)


def _dec(x: float) -> Column:
    return F.lit(Decimal(repr(float(x)))).cast(RATE)


def band_margin_lookup(margins: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Margin rate per band code, by the band of each row's lower bound.

    Two margin rows in one band raise an error when the result is computed.
    """
    band = price_band("price_min_brl", policy)
    rows_in_band = F.count(F.lit(1)).over(Window.partitionBy(band))
    rate = F.when(
        rows_in_band > 1, F.raise_error(F.concat(F.lit("two margin rows fall in band "), band))
    ).otherwise(F.col("assumed_margin_rate"))
    return margins.select(
        band.alias("price_band"), "price_min_brl", "price_max_brl", rate.alias("assumed_margin_rate")
    )


def margin_baseline(
    scorecard: DataFrame, margins: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Per band: exact GMV G (``base_gmv_exact``), margin rate m and exact GP P = sum of row GMV x m (``base_gp_exact``).

    Bands without a margin row drop out.  The margin table has one row per
    band, so it is broadcast.
    """
    lookup = band_margin_lookup(margins, policy).select(
        "price_band", F.col("assumed_margin_rate").alias("margin_rate")
    )
    gmv = F.col("gmv").cast(MONEY)
    return (
        scorecard.join(F.broadcast(lookup), "price_band")
        .groupBy(*by, "price_band")
        .agg(
            F.sum(gmv).alias("base_gmv_exact"),
            F.sum(gmv * F.col("margin_rate").cast(RATE)).alias("base_gp_exact"),
            F.first("margin_rate").alias("margin_rate"),
        )
    )


def move_label(p: Column) -> Column:
    """Signed whole-percent label of a move: -5%, +0%, +5%."""
    return F.format_string("%+d%%", F.rint(p * 100).cast("int"))


def _explode_grid(baseline: DataFrame, moves: Sequence[float], elasticities: Sequence[float]) -> DataFrame:
    pairs = [F.struct(_dec(p).alias("p"), _dec(e).alias("e")) for p in moves for e in elasticities]
    cols = baseline.columns
    return baseline.select(*cols, F.inline(F.array(*pairs)))


def pricing_grid(
    baseline: DataFrame,
    moves: Sequence[float] = DEFAULT_POLICY.price_moves,
    elasticities: Sequence[float] = DEFAULT_POLICY.elasticities,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every band x move x elasticity: base GMV and GP (2 decimals), GMV and GP change in % (1 decimal).

    Rounding is half to even.  GP change is G((1+p)-(1-m))v / P - 1; P is NULL-safe.
    """
    g = _explode_grid(baseline, moves, elasticities)
    m = F.col("margin_rate").cast(RATE)
    v = F.lit(1) + F.col("e") * F.col("p")
    gmv_chg = ((F.lit(1) + F.col("p")) * v - F.lit(1)) * F.lit(100)
    new_gp = F.col("base_gmv_exact") * ((F.lit(1) + F.col("p")) - (F.lit(1) - m)) * v
    gp_chg = (exact_ratio(new_gp, F.nullif(F.col("base_gp_exact"), F.lit(0)), 8) - F.lit(1)) * F.lit(100)
    return g.select(
        *by,
        "price_band",
        move_label(F.col("p")).alias("price_move"),
        as_double("e").alias("elasticity"),
        as_double(half_even("base_gmv_exact", 2)).alias("base_gmv"),
        as_double(half_even("base_gp_exact", 2)).alias("base_gp"),
        as_double(half_even(gmv_chg, 1)).alias("gmv_chg_pct"),
        as_double(half_even(gp_chg, 1)).alias("gp_chg_pct"),
        as_double("p").alias("_move"),
    )


def price_headroom(
    grid: DataFrame, probe_move: float = DEFAULT_POLICY.headroom_probe_move, by: Sequence[str] = ()
) -> DataFrame:
    """Verdict per band: ``room_to_raise`` when every probe-move row has GP change > 0.

    A NULL GP change counts as not positive.
    """
    w = Window.partitionBy(*by, "price_band")
    probe = F.col("_move") == F.lit(float(probe_move))
    ok = F.when(probe, F.coalesce(F.col("gp_chg_pct") > 0, F.lit(False)))
    verdict = F.when(F.bool_and(F.coalesce(ok, F.lit(True))).over(w), F.lit("room_to_raise")).otherwise(
        F.lit("price_sensitive")
    )
    return grid.withColumn("verdict", verdict)


def pricing_scenarios(
    scorecard: DataFrame, margins: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """The pricing grid with its raise verdict, sorted by band, move and elasticity."""
    if policy.headroom_probe_move not in policy.price_moves:
        raise ValueError("the probe move must be one of the grid's moves")
    grid = pricing_grid(margin_baseline(scorecard, margins, policy, by), policy.price_moves, policy.elasticities, by)
    out = price_headroom(grid, policy.headroom_probe_move, by)
    return out.select(*by, *GRID_COLUMNS)


def _move_code(p: float) -> str:
    pct = int(round(abs(p) * 100))
    return "flat" if pct == 0 else (f"down{pct}" if p < 0 else f"up{pct}")


def _elasticity_code(e: float) -> str:
    return "e" + f"{abs(e):.1f}".replace(".", "")


def pricing_pivot(
    grid: DataFrame,
    moves: Sequence[float] = DEFAULT_POLICY.price_moves,
    elasticities: Sequence[float] = DEFAULT_POLICY.elasticities,
) -> DataFrame:
    """One row per band and verdict, one ``gp_<move>_<elasticity>`` column per grid cell."""
    labels = {f"{int(round(p * 100)):+d}%": _move_code(p) for p in moves}
    key_expr = F.lit(None).cast("string")
    for label, code in labels.items():
        key_expr = F.when(F.col("price_move") == label, F.lit(code)).otherwise(key_expr)
    e_expr = F.lit(None).cast("string")
    for e in elasticities:
        e_expr = F.when(F.col("elasticity") == F.lit(float(e)), F.lit(_elasticity_code(e))).otherwise(e_expr)
    keys = [f"gp_{_move_code(p)}_{_elasticity_code(e)}" for p in moves for e in elasticities]
    keyed = grid.withColumn("_key", F.concat(F.lit("gp_"), key_expr, F.lit("_"), e_expr))
    return (
        keyed.groupBy("price_band", "verdict")
        .pivot("_key", keys)
        .agg(F.bround(F.avg("gp_chg_pct"), 1))
        .select("price_band", "verdict", *keys)
    )


def sku_whatif(
    scorecard: DataFrame, margins: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every scorecard row with GMV and a band margin under every move and elasticity, unrounded."""
    lookup = band_margin_lookup(margins, policy).select(
        "price_band", F.col("assumed_margin_rate").alias("m")
    )
    pairs = [
        F.struct(F.lit(float(p)).alias("p"), F.lit(float(e)).alias("e"))
        for p in policy.price_moves
        for e in policy.elasticities
    ]
    rows = scorecard.filter(F.col("gmv").isNotNull()).join(F.broadcast(lookup), "price_band")
    g = rows.withColumn("_s", F.explode(F.array(*pairs)))
    p, e, m, gmv = F.col("_s.p"), F.col("_s.e"), F.col("m"), F.col("gmv")
    v = F.lit(1.0) + e * p
    return g.select(
        "product_id",
        "seller_id",
        "price_band",
        p.alias("price_move"),
        e.alias("elasticity"),
        (gmv * m).alias("base_gp"),
        (gmv * (F.lit(1.0) + p) * v).alias("new_gmv"),
        (gmv * ((F.lit(1.0) + p) - (F.lit(1.0) - m)) * v).alias("new_gp"),
    )


def optimal_price_move(
    baseline: DataFrame,
    elasticities: Sequence[float] = (-0.8, -1.2, -1.6, -3.0),
    moves_pct: Sequence[int] = tuple(range(-20, 21)),
) -> DataFrame:
    """For each band and elasticity, the move in the range that maximises scenario GP.

    GP(p) = G((1+p)-(1-m)) max(0, 1+e p); ties go to the smaller |p|, then the smaller p.
    """
    pairs = [F.struct(F.lit(k / 100).alias("p"), F.lit(float(e)).alias("e")) for e in elasticities for k in moves_pct]
    g = baseline.withColumn("_s", F.explode(F.array(*pairs)))
    p, e = F.col("_s.p"), F.col("_s.e")
    G, m = F.col("base_gmv_exact").cast("double"), F.col("margin_rate")
    gp = G * ((F.lit(1.0) + p) - (F.lit(1.0) - m)) * F.greatest(F.lit(0.0), F.lit(1.0) + e * p)
    scored = g.select("price_band", e.alias("elasticity"), p.alias("p"), gp.alias("gp"), (G * m).alias("base"))
    best = F.struct(-F.col("gp"), F.abs(F.col("p")), F.col("p"))
    return scored.groupBy("price_band", "elasticity").agg(
        F.min_by("p", best).alias("best_move"),
        F.max("gp").alias("best_gp"),
        F.first("base").alias("_base"),
    ).select(
        "price_band",
        "elasticity",
        "best_move",
        "best_gp",
        ((F.try_divide(F.col("best_gp"), F.nullif(F.col("_base"), F.lit(0.0))) - F.lit(1.0)) * F.lit(100.0)).alias("gp_chg_pct"),
    )


def breakeven_price_move(baseline: DataFrame, elasticities: Sequence[float] = DEFAULT_POLICY.elasticities) -> DataFrame:
    """The non-zero move where G((1+p)-(1-m))(1+e p) returns to G m: p = -(1 + e m) / e."""
    pairs = [F.lit(float(e)) for e in elasticities]
    g = baseline.withColumn("elasticity", F.explode(F.array(*pairs)))
    m, e = F.col("margin_rate"), F.col("elasticity")
    return g.select(
        "price_band",
        "elasticity",
        m.alias("margin"),
        (-(F.lit(1.0) + e * m) / e).alias("breakeven_move"),
    )
