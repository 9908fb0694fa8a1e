"""Models on the scorecard and the fact: margin simulation, segmentation, elasticity, forecasting.

Monte Carlo margins are simulated on the executors with a counter-based
random number (a hash of the row key, the draw and the seed), so every draw
is reproducible regardless of partitioning; each partition folds its rows
into one partial sum per band and draw, and Spark adds the partials.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.bands import price_band
from shelfwise.functions.calendar import in_window, week_start
from shelfwise.functions.numeric import exact_mean
from shelfwise.policy import DEFAULT_POLICY, Policy

def _counter_rng():
    """Build the draw function inside a closure, so it is shipped to executors by value."""

    def uniform_draws(keys: np.ndarray, draws: int, seed: int) -> np.ndarray:
        """A (len(keys), draws) matrix of U[0, 1) numbers fixed by (key, draw, seed).

        Counter-based: splitmix64 of the key mixed with the seed starts a
        stream and draw d is splitmix64 of that start plus d times an odd
        constant, so a row's draws do not depend on where it is processed.
        """
        with np.errstate(over="ignore"):
            base = mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(seed))
            counters = base[:, None] + np.arange(draws, dtype=np.uint64)[None, :] * np.uint64(0xD1B54A32D192ED03)
            bits = mix(counters) >> np.uint64(11)
        return bits.astype(np.float64) / float(1 << 53)

    def mix(x):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))

    return uniform_draws


uniform_draws = _counter_rng()


def margin_draw_sums(rows: DataFrame, draws: int, seed: int, spread: float, chunk: int = 2048) -> DataFrame:
    """Per band and draw, the partition-local sum of gmv x sampled margin; rows need key, price_band, gmv, m.

    Each row's contribution is rounded to whole cents and summed as int64,
    so partial sums (and Spark's sum of them) are exact: the result does not
    depend on partitioning or on the order in which partials arrive.
    """
    schema = T.StructType(
        [T.StructField("price_band", T.StringType()), T.StructField("draw", T.IntegerType()), T.StructField("gp_cents", T.LongType())]
    )
    draw_matrix = uniform_draws

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for band, g in pdf.groupby("price_band"):
                total = acc.setdefault(band, np.zeros(draws, dtype=np.int64))
                for i in range(0, len(g), chunk):
                    part = g.iloc[i : i + chunk]
                    u = draw_matrix(part["key"].to_numpy(), draws, seed)
                    margin = part["m"].to_numpy()[:, None] + spread * (2.0 * u - 1.0)
                    cents = np.rint(part["gmv"].to_numpy()[:, None] * margin * 100.0).astype(np.int64)
                    total += cents.sum(axis=0)
        for band, total in acc.items():
            yield pd.DataFrame({"price_band": band, "draw": np.arange(draws, dtype=np.int32), "gp_cents": total})

    return rows.select("key", "price_band", "gmv", "m").mapInPandas(fold, schema)


def monte_carlo_margins(
    scorecard: DataFrame, margins_by_band: DataFrame, draws: int = 2000, seed: int = 7, spread: float = 0.05
) -> DataFrame:
    """Spread of each band's GP when every row's margin is drawn uniformly from m +/- spread.

    ``margins_by_band`` has price_band and m.  Returns expected GP (sum of
    gmv x m) and the 5th and 95th percentiles of the simulated band GP.
    """
    rows = (
        scorecard.filter(F.col("gmv").isNotNull())
        .join(F.broadcast(margins_by_band), "price_band")
        .withColumn("key", F.xxhash64("product_id", "seller_id", "price_band"))
    )
    sims = (
        margin_draw_sums(rows, draws, seed, spread)
        .groupBy("price_band", "draw")
        .agg((F.sum("gp_cents") / F.lit(100.0)).alias("gp"))
    )
    spread_stats = sims.groupBy("price_band").agg(
        F.percentile("gp", [0.05, 0.95]).alias("_p")
    )
    expected = rows.groupBy("price_band").agg(
        F.sum(F.col("gmv").cast("decimal(22,2)") * F.col("m").cast("decimal(10,6)")).cast("double").alias("expected_gp")
    )
    return expected.join(spread_stats, "price_band").select(
        "price_band",
        "expected_gp",
        F.col("_p")[0].alias("gp_p05"),
        F.col("_p")[1].alias("gp_p95"),
    )


#: Fixed, so that the fit does not depend on how many partitions the rows come in.
FIT_PARTITIONS = 64
FEATURES = ("gmv", "velocity", "avg_review_filled", "freight_ratio_filled")


def kmeans_segments(
    normalised: DataFrame, keys: Sequence[str], k: int = 4, seed: int = 11, max_iter: int = 40
) -> tuple[DataFrame, list]:
    """Cluster rows on their normalised features with Spark ML k-means.

    ``normalised`` carries ``n_<feature>`` columns in [0, 1].  Returns the rows
    with ``segment`` and ``distance`` (to their centre) and the centres.  The
    starting centres are drawn by partition and row order, so rows are dealt
    and sorted by their ``keys`` first: equal rows give equal segments.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = [f"n_{f}" for f in FEATURES]
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(
        normalised.repartition(FIT_PARTITIONS, *keys).sortWithinPartitions(*keys)
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre_arr = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    out = model.transform(vec).drop("_features")
    dist = F.sqrt(
        F.aggregate(
            F.sequence(F.lit(0), F.lit(len(cols) - 1)),
            F.lit(0.0),
            lambda acc, i: acc + F.pow(F.array(*[F.col(c) for c in cols])[i] - centre_arr[F.col("segment")][i], 2),
        )
    )
    return out.withColumn("distance", dist), centres


def weekly_price_points(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per product and week (from Monday): units sold, mean price, and the band of that price."""
    sold = fact.where(F.col("price") > 0).groupBy("product_id", week_start("ts").alias("week"))
    weekly = sold.agg(F.count(F.lit(1)).alias("units"), exact_mean(F.sum("price"), F.count("price")).alias("price"))
    return weekly.withColumn("price_band", price_band("price", policy))


def rolling_elasticity(weekly: DataFrame, weeks: int = 13) -> DataFrame:
    """Price elasticity per band, estimated anew for every run of ``weeks`` successive weeks.

    ``weekly`` comes from ``weekly_price_points`` and is read twice.  Each week
    of a product joins the up to ``weeks`` runs it belongs to, so a run is
    estimated from its own weeks alone.  ``week_start`` is the run's last
    Monday; runs lie between the first and the last week with a sale, and
    weeks without sales count.  Within a run and band, a product tells
    something only if it had two or more prices; the slope of ln(units) on
    ln(price) is taken around each product's own means.
    """
    span = weekly.agg(F.min("week").alias("first"), F.max("week").alias("last"))
    ends = F.sequence(F.greatest("week", F.date_add("first", 7 * (weeks - 1))), F.least(F.date_add("week", 7 * (weeks - 1)), "last"), F.expr("interval 7 days"))
    whole = F.greatest("week", F.date_add("first", 7 * (weeks - 1))) <= F.least(F.date_add("week", 7 * (weeks - 1)), "last")
    x, y = F.log(F.col("price").cast("double")), F.log(F.col("units").cast("double"))
    products = (
        weekly.crossJoin(F.broadcast(span))
        .where(whole)
        .withColumn("week_start", F.explode(ends))
        .groupBy("price_band", "week_start", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_sxy(y, x).alias("sxy"),
            F.regr_sxx(y, x).alias("sxx"),
            (F.min("price") < F.max("price")).alias("varied"),
        )
        .where("varied")
    )
    return products.groupBy("price_band", "week_start").agg(
        (F.round(F.sum("sxy") / F.sum("sxx"), 6) + F.lit(0.0)).alias("elasticity"),
        F.sum("n").alias("n_obs"),
        F.count(F.lit(1)).alias("n_products"),
    ).select("price_band", "week_start", "elasticity", "n_obs", "n_products")


def within_product_elasticity(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per band, the within-product least-squares slope of ln(units) on ln(price) over product-weeks.

    Observations are (product, week) with units = rows and price = mean
    price; an observation's band is the band of its mean price.  Each
    product's own means are subtracted first; products with fewer than two
    distinct weekly prices in the band are left out.  A product's window
    holds its weeks, bounded by the calendar.
    """
    weekly = (
        fact.filter(F.col("price").isNotNull() & (F.col("price") > 0))
        .groupBy("product_id", week_start("ts").alias("week"))
        .agg(F.count(F.lit(1)).alias("units"), (F.sum("price") / F.count("price")).alias("_p"))
        .withColumn("price_band", price_band("_p", policy))
        .withColumn("x", F.log(F.col("_p").cast("double")))
        .withColumn("y", F.log(F.col("units").cast("double")))
    )
    w = Window.partitionBy("price_band", "product_id")
    obs = (
        weekly.withColumn("_distinct", F.size(F.collect_set("_p").over(w)))
        .filter(F.col("_distinct") >= 2)
        .withColumn("xd", F.col("x") - F.avg("x").over(w))
        .withColumn("yd", F.col("y") - F.avg("y").over(w))
    )
    return obs.groupBy("price_band").agg(
        F.sum(F.col("xd") * F.col("yd")).alias("_sxy"),
        F.sum(F.col("xd") * F.col("xd")).alias("_sxx"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("product_id").alias("n_products"),
    ).select(
        "price_band",
        F.when(F.col("_sxx") > 1e-12, F.col("_sxy") / F.col("_sxx")).alias("elasticity"),
        "n_obs",
        "n_products",
    )


def event_week_forecast(fact: DataFrame, policy: Policy = DEFAULT_POLICY, history_weeks: int = 8) -> DataFrame:
    """Forecast each band's event-week GMV from the weeks before it, without the promotion.

    Weekly GMV over the ``history_weeks`` weeks before the event start is
    fitted with a least-squares line (week index on GMV); the forecast is the
    line at the event week.  Returns the naive mean, the trend forecast,
    the actual event GMV and the lift over the trend forecast.  Weeks with no
    sales count as 0, so the fit needs only two sums per band, and one pass.
    """
    start = policy.event_start
    first = start - dt.timedelta(days=7 * history_weeks)
    before, event = in_window("ts", (first, start)), in_window("ts", policy.event_window)
    week = F.floor(F.datediff(F.to_date("ts"), F.lit(first)) / 7).cast("int")

    def total(value, within):
        return F.sum(F.when(within, value)).cast("double")

    weeks, n = range(history_weeks), float(history_weeks)
    fit = fact.where(before | event).groupBy("price_band").agg(
        F.coalesce(total(F.col("price") * week, before), F.lit(0.0)).alias("_sxy"),
        F.coalesce(total(F.col("price"), before), F.lit(0.0)).alias("_sy"),
        total(F.col("price"), event).alias("actual_event_gmv"),
    ).withColumn("baseline_mean_wk", F.col("_sy") / F.lit(n))
    sx = sum(range(len(weeks)))
    sxx = sum(i * i for i in range(len(weeks)))
    slope = (F.col("_sxy") - F.lit(sx) * F.col("_sy") / F.lit(n)) / F.lit(sxx - sx * sx / n)
    intercept = F.col("baseline_mean_wk") - slope * F.lit(sx / n)
    out = fit.select(
        "price_band",
        "actual_event_gmv",
        F.lit(history_weeks).alias("weeks_used"),
        "baseline_mean_wk",
        slope.alias("trend_per_week"),
        F.greatest(F.lit(0.0), intercept + slope * F.lit(float(len(weeks)))).alias("trend_forecast"),
    )
    return out.select(
        "price_band",
        "weeks_used",
        "baseline_mean_wk",
        "trend_per_week",
        "trend_forecast",
        "actual_event_gmv",
        F.when(F.col("trend_forecast") > 0, (F.coalesce("actual_event_gmv", F.lit(0.0)) / F.col("trend_forecast") - 1) * 100).alias(
            "lift_vs_forecast_pct"
        ),
    )


def margin_waterfall(
    scorecard: DataFrame,
    delisted: DataFrame,
    margins_by_band: DataFrame,
    price_move: float = 0.05,
    elasticity: float = -1.2,
) -> DataFrame:
    """Split the main category's GP change under a price move plus delisting into effects per band.

    Starting from base GP (sum of gmv x m) the steps are: delisting (GP of the
    delisted rows removed), price (the retained GMV re-priced at unchanged
    volume: G_r x p), and the volume response at the new unit margin,
    G_r (m + p)(v - 1) with v = 1 + e p.  That response is divided into mix (the
    band's shift in GMV share, valued at its margin over the category's base
    margin) and volume (the rest).  Base GP plus the four effects is the new GP.
    """
    flagged = scorecard.filter(F.col("gmv").isNotNull()).join(
        delisted.select("product_id", "seller_id", "price_band").distinct().withColumn("_d", F.lit(True)),
        ["product_id", "seller_id", "price_band"],
        "left",
    ).join(F.broadcast(margins_by_band), "price_band")
    per = flagged.groupBy("price_band").agg(
        F.sum("gmv").alias("G"),
        F.sum(F.when(F.col("_d").isNull(), F.col("gmv")).otherwise(0.0)).alias("G_r"),
        F.first("m").alias("m"),
    )
    p, e = F.lit(price_move), F.lit(elasticity)
    v = F.lit(1.0) + e * p
    step = per.select(
        "price_band",
        "G",
        "G_r",
        "m",
        (F.col("G") * F.col("m")).alias("base_gp"),
        (-(F.col("G") - F.col("G_r")) * F.col("m")).alias("delisting_effect"),
        (F.col("G_r") * p).alias("price_effect"),
        (F.col("G_r") * (F.col("m") + p) * (v - F.lit(1.0))).alias("response"),
        (F.col("G_r") * (F.lit(1.0) + p) * v).alias("new_gmv"),
    )
    everything = Window.partitionBy(F.lit(1))
    w = (
        step.withColumn("_G", F.sum("G").over(everything))
        .withColumn("_N", F.sum("new_gmv").over(everything))
        .withColumn("_m0", F.sum("base_gp").over(everything) / F.col("_G"))
    )
    share_shift = F.col("new_gmv") / F.col("_N") - F.col("G") / F.col("_G")
    mix = share_shift * F.col("_N") * (F.col("m") - F.col("_m0"))
    return w.select(
        "price_band",
        "base_gp",
        "delisting_effect",
        "price_effect",
        (F.col("response") - mix).alias("volume_effect"),
        mix.alias("mix_effect"),
        (F.col("base_gp") + F.col("delisting_effect") + F.col("price_effect") + F.col("response")).alias("new_gp"),
    )
