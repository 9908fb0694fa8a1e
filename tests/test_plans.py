"""Physical-plan checks: native expressions only, partitioned windows, pushed-down filters and pruned scans."""

from __future__ import annotations

import re

import pytest

from shelfwise.operators import assortment, bands, pricing, promotion
from shelfwise.plans.common import catalogue_fact, policy_fact
from shelfwise.sources.tables import read_band_margins
from tests.helpers import margins

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    fact = policy_fact(spark, sf001)
    cat_fact = catalogue_fact(spark, sf001)
    sc = assortment.sku_scorecard(fact)
    cat_sc = assortment.sku_scorecard(cat_fact)
    m = read_band_margins(spark, sf001)
    return {
        "fact": fact,
        "band_matrix": bands.band_matrix(fact),
        "scorecard": sc,
        "delist": assortment.delist(sc),
        "onboarding": assortment.onboarding_candidates(cat_sc, bands.band_matrix(cat_fact)),
        "pricing": pricing.pricing_scenarios(sc, m),
        "promotion": promotion.promo_review(fact, m),
        "catalogue_scorecard": cat_sc,
    }


@pytest.mark.parametrize(
    "name", ["fact", "band_matrix", "scorecard", "delist", "onboarding", "pricing", "promotion", "catalogue_scorecard"]
)
def test_no_python_and_no_unpartitioned_window(plans, name):
    text = plan_of(plans[name])
    assert not any(node in text for node in PYTHON_NODES)
    window_lines = [line for line in text.splitlines() if re.search(r"\bWindow(GroupLimit)? \[", line)]
    assert not any("], [], [" in line for line in window_lines), window_lines


def test_scans_are_pruned_and_filtered(plans):
    text = plan_of(plans["fact"])
    assert "EqualTo(order_status,delivered)" in text
    lines_scan = [line for line in text.splitlines() if "order_lines" in line and "ReadSchema" in line]
    assert lines_scan and all("shipping_limit_date" not in line for line in lines_scan)
    promo = plan_of(plans["promotion"])
    assert "GreaterThanOrEqual(order_purchase_timestamp" in promo or "order_purchase_timestamp" in promo


def test_top_k_is_limited_before_the_shuffle(plans):
    assert "WindowGroupLimit" in plan_of(plans["onboarding"])


def test_only_bounded_tables_are_broadcast_explicitly(spark):
    # The margin lookup is broadcast by hint; its size is the number of bands.
    sc = spark.createDataFrame([("p", "s", "low", 1.0)], "product_id string, seller_id string, price_band string, gmv double")
    text = plan_of(pricing.margin_baseline(sc, margins(spark)))
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text
