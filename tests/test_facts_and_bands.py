"""Fact build and band matrix on hand-made rows."""

from __future__ import annotations


from shelfwise.functions.bands import price_band
from shelfwise.functions.numeric import half_even, half_up
from shelfwise.operators import bands
from shelfwise.operators.facts import assign_price_band, build_fact
from tests.helpers import money, sales_tables, ts


def _tables(spark):
    lines = [
        ("o1", 1, "p1", "s1", ts(2017, 1, 5), money(10), money(2)),
        ("o1", 2, "p2", "s1", ts(2017, 1, 5), money(30), money(3)),
        ("o2", 1, "p1", "s2", ts(2017, 1, 6), money(12), money(1)),
        ("o3", 1, "p1", "s1", ts(2017, 1, 7), money(12), money(1)),  # undelivered order
        ("o4", 1, "p3", "s1", ts(2017, 1, 7), money(12), money(1)),  # product without category
        ("o5", 1, "p4", "s1", ts(2017, 1, 7), money(12), money(1)),  # untranslated category
        ("o6", 1, "p1", "s1", ts(2017, 1, 7), money(12), money(1)),  # legacy upper-case status
        ("o2", 1, "p1", "s2", ts(2017, 1, 6), money(12), money(1)),  # repeated line stays
    ]
    orders = [
        (o, "c", st, ts(2017, 1, 1), None, None, None, ts(2017, 2, 1))
        for o, st in [("o1", "delivered"), ("o2", "delivered"), ("o3", "shipped"), ("o4", "delivered"), ("o5", "delivered"), ("o6", "DELIVERED")]
    ]
    products = [("p1", "casa", 1, 1, 1, 1), ("p2", "casa", 1, 1, 1, 1), ("p3", None, 1, 1, 1, 1), ("p4", "unknown", 1, 1, 1, 1)]
    categories = [("casa", "housewares")]
    reviews = [
        ("r1", "o1", 2, None, None, ts(2017, 1, 9), ts(2017, 1, 9)),
        ("r2", "o1", 5, None, None, ts(2017, 1, 9), ts(2017, 1, 9)),
    ]
    return sales_tables(spark, lines, orders, products, categories, reviews)


def test_fact_keeps_delivered_translated_lines_with_review_means(spark):
    t = _tables(spark)
    fact = build_fact(t.lines, t.orders, t.products, t.categories, t.reviews).collect()
    got = sorted((r.order_id, r.order_item_id, r.review_score) for r in fact)
    assert got == [("o1", 1, 3.5), ("o1", 2, 3.5), ("o2", 1, None), ("o2", 1, None)]
    assert {r.cat for r in fact} == {"housewares"}


def test_price_band_edges_and_null(spark):
    df = spark.createDataFrame([(money(x),) for x in [24.99, 25, 50, 100, None]], "price decimal(12,2)")
    got = [r.price_band for r in assign_price_band(df).collect()]
    assert got == ["low", "mid", "mid_high", "high", "high"]
    assert [r[0] for r in df.select(price_band("price")).collect()] == got


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125, 2.675)], "a double, b double")
    r = df.select(half_up("a", 2), half_even("a", 2), half_up("b", 2)).first()
    assert tuple(r) == (0.13, 0.12, 2.68)


def test_verdicts_at_the_thresholds(spark):
    rows = [(1.25, 0.1, 0.1), (1.26, 0.1, 0.1), (0.80, 0.1, 0.1), (0.79, 0.1, 0.1), (None, 0.0, 0.2), (None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "gap_ratio double, sku_share double, gmv_share double")
    got = [r.band_verdict for r in bands.band_verdicts(df).collect()]
    assert got == ["balanced", "undersupplied", "balanced", "oversupplied", "undersupplied", "balanced"]


def test_matrix_counts_multi_band_products_in_each_band(spark):
    t = _tables(spark)
    fact = build_fact(t.lines, t.orders, t.products, t.categories, t.reviews)
    m = {r.price_band: r for r in bands.band_matrix(fact).collect()}
    assert m["low"].skus == 1 and m["low"].items == 3 and m["low"].gmv == 34.0
    assert m["mid"].skus == 1 and m["mid"].avg_review == 3.5
    assert abs(m["low"].sku_share + m["mid"].sku_share - 1.0) < 1e-12


def test_gap_ratio_uses_rounded_shares(spark):
    df = spark.createDataFrame([("c", "low", 1, money(1)), ("c", "high", 2, money(2))], "cat string, price_band string, skus long, gmv_exact decimal(22,2)")
    out = {r.price_band: r for r in bands.band_shares(df).collect()}
    assert out["low"].sku_share == 0.3333 and out["low"].gmv_share == 0.3333 and out["low"].gap_ratio == 1.0
