"""What new sales and reviews change: the category decisions of an earlier date against those of today."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import assortment, bands, reconcile, reports
from shelfwise.operators.facts import FACT_COLUMNS, fact_as_known
from shelfwise.plans.catalogue import skus_and_totals
from shelfwise.plans.common import output_folder, publish, reuse, sales
from shelfwise.plans.decisions import delist_of, onboarding_of, pricing_of
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.sources.tables import read_band_margins


def decision_change_report(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, date: dt.datetime = dt.datetime(2018, 6, 1),
) -> DataFrame:
    """Every supply verdict, price verdict, delisting and onboarding that differs from what was known at ``date``.

    Both runs come from one stored fact.  The revenue of both must agree with
    it before the report is written.
    """
    fact, margins = reuse(fact_as_known(sales(spark, folder), policy, date)), read_band_margins(spark, folder)
    known = fact.where("was_known").withColumn("review_score", F.col("known_score"))
    before, after = (_decisions(f.select(*FACT_COLUMNS), margins, policy) for f in (known, fact))
    changes = reports.changed_decisions(before, after)
    return publish(changes, output_folder(spark, "decision_change_report", output_dir), "decision_changes")


def _decisions(fact: DataFrame, margins: DataFrame, policy: Policy) -> DataFrame:
    """The decisions that follow from ``fact``, one per row; raises if a table's revenue differs from the fact's."""
    skus, totals = skus_and_totals(fact, policy)
    main = F.lit(policy.main_category)
    matrix = bands.band_matrix_from_skus(skus, policy)
    sc = reuse(assortment.score_skus(skus.where(F.col("cat") == main), policy))
    grid = pricing_of(sc, margins, policy)
    prices = grid.select(main.alias("cat"), "price_band", "base_gmv", "verdict").distinct()
    main_total = totals.where(F.col("cat") == main)
    for found, modules in (
        (totals, {"band_matrix": ("full_period", matrix, "gmv")}),
        (main_total, {"scorecard": ("full_period", sc, "gmv"), "pricing": ("full_period", prices, "base_gmv")}),
    ):
        reconcile.require_passed(reconcile.reconcile(found, modules, found.select("cat"), policy.tolerance))
    return reduce(
        DataFrame.unionByName,
        (
            reports.decisions_of("band_matrix", matrix, "band_verdict", ("cat", "price_band")),
            reports.decisions_of("pricing", prices, "verdict", ("cat", "price_band")),
            reports.decisions_of("delist", delist_of(sc, policy), "reason", ("cat", *assortment.SKU_KEY)),
            reports.decisions_of("onboarding", onboarding_of(sc, matrix, policy), "band", ("cat", "seller_id")),
        ),
    )
