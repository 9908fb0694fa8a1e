"""Figures worked out by hand, where rounding or a type limit could spoil them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.ids import id_set
from shelfwise.operators import promotion, quality, reports, sellers, trends
from shelfwise.policy import DEFAULT_POLICY, policy_from_json
from tests.helpers import fact_rows, ts


def sale(order, product, price, when, seller="s1"):
    return (order, product, seller, price, 1, when, "housewares", None, "low")


def test_overall_lift_is_rounded_once(spark):
    matrix = spark.createDataFrame([("c", 1.0, 1)], "cat string, gmv double, skus long")
    delisted = spark.createDataFrame([], "cat string")
    promo = spark.createDataFrame([("c", 1.0, 9000.0, 3000.15)], "cat string, promo_roi_total double, gmv double, gmv_wk double")
    assert reports.category_kpis(matrix, delisted, promo).first().lift_pct == 199.99


def test_discount_cost_keeps_its_decimals(spark):
    before = [sale(f"b{i}", "p", p, ts(2017, 11, 1)) for i, p in enumerate((10.00, 10.00, 10.04))]
    fact = fact_rows(spark, [*before, sale("e", "p", 10.00, ts(2017, 11, 21))])
    row = promotion.discount_by_product(fact, DEFAULT_POLICY).first()
    assert row.discount_cost == pytest.approx(0.04 / 3, rel=1e-9)


def test_daily_baseline_keeps_its_decimals(spark):
    fact = fact_rows(spark, [sale("b", "p", 10, ts(2017, 11, 1)), sale("e", "p", 5, ts(2017, 11, 20))])
    first = promotion.promo_daily_curve(fact, DEFAULT_POLICY).orderBy("day").first()
    assert first.base_daily_gmv == pytest.approx(10 / 28, rel=1e-9)
    assert first["index"] == pytest.approx(14, rel=1e-9)


def test_trailing_mean_keeps_its_decimals(spark):
    fact = fact_rows(spark, [sale(str(i), "p", p, ts(2017, 11, 6 + 7 * i)) for i, p in enumerate((10.00, 10.00, 9.99))])
    last = trends.weekly_category_gmv_change(fact).orderBy(F.desc("week_start")).first()
    assert last.trailing_4w == pytest.approx(29.99 / 3, rel=1e-9)


def test_ids_lose_white_space_only(spark):
    df = spark.createDataFrame([("\u0085a ;﻿b;\t ;a",)], "ids string")
    assert df.select(id_set("ids")).first()[0] == ["a", "﻿b"]


def test_audit_status(spark):
    ledgers = {
        f"evidence_{n}": spark.range(i) for i, n in enumerate(("sources", "claims", "assumptions", "gaps", "contradictions"))
    }
    found = spark.createDataFrame([("b",), ("a",), ("b",)], "check_name string")
    assert quality.audit_status(ledgers, found).first() == ("failed", 1, 0, 4, 3, 2, 3, ["a", "b"])
    assert quality.audit_status(ledgers, found.limit(0)).first()[::6] == ("passed", 0)


def test_seller_shares(spark):
    when = ts(2017, 1, 1)
    fact = fact_rows(spark, [sale("1", "p", 6, when, "b"), sale("2", "p", 2, when, "a"), sale("3", "p", 2, when, "c"), sale("4", "p", None, when, "d")])
    rows = sellers.seller_concentration(fact).orderBy("rank").collect()
    assert [(r.seller_id, r["rank"], r.share, r.cumulative_share) for r in rows] == [
        ("b", 1, 0.6, 0.6), ("a", 2, 0.2, 0.8), ("c", 3, 0.2, 1.0), ("d", 4, 0.0, 1.0)
    ]


def test_seller_deliveries(spark):
    lines = spark.createDataFrame([("1", "s"), ("1", "s"), ("2", "s"), ("3", "s"), ("4", "s")], "order_id string, seller_id string")
    day = [("1", "delivered", ts(2018, 1, 5, 23), ts(2018, 1, 5)), ("2", "delivered", ts(2018, 1, 8), ts(2018, 1, 5)),
           ("3", "delivered", None, ts(2018, 1, 5)), ("4", "DELIVERED", ts(2018, 1, 9), ts(2018, 1, 5))]
    orders = spark.createDataFrame(
        day, "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    )
    reviews = spark.createDataFrame([("1", 4.5)], "order_id string, review_score double")
    assert sellers.seller_delivery_review(lines, orders, reviews).first() == ("s", 2, 1, 0.5, 3.0, 4.5, None)


def test_policy_file():
    policy = policy_from_json('{"main_category": "toys", "event_start": "2018-05-01", "event_end": "2018-05-07", "price_moves": [0, 0.05]}')
    assert policy.main_category == "toys" and policy.event_window[0].month == 5 and policy.price_moves == (0, 0.05)
    for wrong in ('{"main_categry": "toys"}', "[]", '{"weights": {"gmv": 1}}', '{"delist_percentile": 1}'):
        with pytest.raises(ValueError):
            policy_from_json(wrong)
