"""Baskets, past decisions, seller histories and rolling estimates, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import assortment, baskets, models, sellers
from shelfwise.operators.facts import past_and_present_facts
from shelfwise.plans import catalogue, decisions, quality
from shelfwise.plans.common import catalogue_fact, sales
from shelfwise.policy import DEFAULT_POLICY
from shelfwise.sources.tables import read_ledgers
from tests.conftest import assert_same_rows, data_root
from tests.helpers import fact_rows, money, sales_tables, ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request) -> str:
    return str(data_root() / request.param)


@pytest.fixture(scope="module")
def fact(spark, folder) -> list:
    return catalogue_fact(spark, folder).collect()


def dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


# ---------------------------------------------------------------- baskets


def plain_pairs(rows) -> dict:
    bought = defaultdict(set)
    for order, product in rows:
        bought[order].add(product)
    singles = Counter(p for b in bought.values() for p in b)
    pairs = Counter(pair for b in bought.values() for pair in combinations(sorted(b), 2))
    return {
        (a, b, n, singles[a], singles[b], round(n * len(bought) / (singles[a] * singles[b]), 9)) for (a, b), n in pairs.items()
    }


def found_pairs(df) -> set:
    return {(*tuple(r)[:5], round(r.lift, 9)) for r in df.collect()}


def test_pairs_of_the_catalogue(spark, folder, fact):
    found = found_pairs(catalogue.products_bought_together(spark, folder))
    assert found == plain_pairs((r.order_id, r.product_id) for r in fact) and found


def test_large_baskets_are_dealt_into_blocks_without_losing_a_pair(spark):
    rows = [("big", f"p{i:03d}") for i in range(90)] * 2 + [("small", "p001"), ("small", "p002"), ("single", "p001")]
    made = spark.createDataFrame(rows, "order_id string, product_id string")
    dealt = baskets.basket_products(made, block_products=7)
    assert dealt.agg(F.max("blocks")).first()[0] == 13
    assert found_pairs(baskets.products_bought_together(dealt)) == plain_pairs(rows)


# ---------------------------------------------------------------- the delisting rule on the past


def test_backtest_does_not_know_later_reviews(spark):
    """One order before the split is reviewed well in time and badly afterwards; only the first review is known."""
    split = dt.datetime(2018, 3, 1)

    def order(name, when):
        return (name, "c", "delivered", when, None, None, None, when)

    def review(name, score, created):
        return (name + str(score), name, score, None, None, created, created)

    orders = [order("old", ts(2018, 1, 5)), order("new", ts(2018, 4, 1)), order("edge", split)]
    lines = [(o, 1, "p", "s", split, money(30), money(3)) for o in ("old", "new", "edge")]
    reviews = [review("old", 5, ts(2018, 1, 9)), review("old", 1, split), review("new", 2, ts(2018, 4, 9)), review("new", 4, ts(2018, 5, 9))]
    tables = sales_tables(spark, lines, orders, [("p", "utilidades", 1, 1, 1, 1)], [("utilidades", "housewares")], reviews)
    known = {r.order_id: r.review_score for r in past_and_present_facts(tables, DEFAULT_POLICY, split).collect()}
    assert known == {"old": 5.0, "new": 3.0, "edge": None}


def test_backtest_compares_outcomes(spark):
    day = ts(2018, 4, 1)
    judged = spark.createDataFrame(
        [("a", "s", "low", "poor_reviews", 10), ("b", "s", "low", None, 20), ("b", "t", "low", None, 5), ("c", "s", "low", None, None)],
        "product_id string, seller_id string, price_band string, reason string, g int",
    ).withColumn("gmv_exact", F.col("g").cast("decimal(22,2)"))
    later = fact_rows(
        spark,
        [
            ("o1", "b", "s", 9, 1, day, "x", 4.0, "low"),
            ("o1", "b", "s", 9, 1, day, "x", 4.0, "low"),
            ("o2", "b", "t", None, 1, day, "x", 1.0, "low"),
            ("o3", "b", "s", 99, 1, day, "x", 1.0, "mid_high"),
        ],
    )
    found = {r.outcome: tuple(r)[1:] for r in assortment.delist_backtest(judged, later).collect()}
    assert found == {"poor_reviews": (1, 10.0, 0, 0, 0.0, None), "kept": (3, 25.0, 2, 3, 18.0, 3.0)}


def test_backtest_of_the_tables(spark, folder):
    rows = dicts(decisions.delist_rule_backtest(spark, folder))
    whole = decisions.fact_table_build(spark, folder).where("cat = 'housewares'")
    past = whole.where("ts < timestamp_ntz'2018-03-01'")
    assert math.isclose(sum(r["past_gmv"] for r in rows), float(past.agg(F.sum("price")).first()[0]))
    keys = past.select(*assortment.SKU_KEY).distinct()
    again = whole.where("ts >= timestamp_ntz'2018-03-01'").join(keys, list(assortment.SKU_KEY), "left_semi")
    assert sum(r["later_items"] for r in rows) == again.count()
    assert sum(r["still_selling"] for r in rows) == again.select(*assortment.SKU_KEY).distinct().count()
    assert {r["outcome"] for r in rows} == {"bottom_score", "poor_reviews", "kept"}


# ---------------------------------------------------------------- rolling elasticity


def test_runs_of_weeks_need_the_whole_span(spark):
    made = spark.createDataFrame(
        [("p", dt.date(2018, 1, 1), 8, 10.0, "low"), ("p", dt.date(2018, 1, 15), 2, 20.0, "low")],
        "product_id string, week date, units bigint, price double, price_band string",
    )
    assert [tuple(r) for r in models.rolling_elasticity(made, 3).collect()] == [("low", dt.date(2018, 1, 15), -2.0, 2, 1)]
    assert models.rolling_elasticity(made, 2).count() == 0 and models.rolling_elasticity(made, 4).count() == 0


# ---------------------------------------------------------------- sellers


def plain_history(tables) -> tuple[list[dict], list[dict]]:
    of_order = defaultdict(set)
    for r in tables.lines.select("order_id", "seller_id").collect():
        of_order[r.order_id].add(r.seller_id)
    orders = tables.orders.collect()
    answered = defaultdict(list)
    for r in tables.reviews.collect():
        for seller in of_order.get(r.order_id, ()):
            answered[seller].append((r.review_answer_timestamp, r.review_score))
    ratings, spells = [], defaultdict(list)
    for o in orders:
        bought, gone = o.order_purchase_timestamp, o.order_delivered_carrier_date
        for seller in of_order.get(o.order_id, ()):
            known = [s for at, s in answered[seller] if at < bought]
            mean = sum(known) / len(known) if known else None
            ratings.append({"order_id": o.order_id, "seller_id": seller, "ts": bought, "known_reviews": len(known), "rating": mean})
            if gone is not None and gone > bought:
                spells[seller].append((bought, gone))
    peaks = []
    for seller, open_orders in spells.items():
        moves = sorted([(a, 1) for a, _ in open_orders] + [(b, -1) for _, b in open_orders], key=lambda m: m)
        now, most, at = 0, 0, None
        for when, change in moves:
            now += change
            if now > most:
                most, at = now, when
        peaks.append({"seller_id": seller, "orders": len(open_orders), "peak_open": most, "peak_at": at})
    return ratings, peaks


def test_seller_histories(spark, folder):
    ratings, peaks = plain_history(sales(spark, folder))
    found = catalogue.seller_rating_at_purchase(spark, folder)
    assert_same_rows(dicts(found), ratings, found.columns, ["order_id", "seller_id"])
    found = catalogue.seller_open_order_peak(spark, folder)
    assert_same_rows(dicts(found), peaks, found.columns, ["seller_id"])


def test_ties_in_seller_histories(spark):
    """A review answered at the instant of a purchase is not known yet, and a handover makes room for a purchase."""
    noon, later = ts(2018, 1, 1), ts(2018, 1, 3)

    def order(name, bought, handed_over):
        return (name, "c", "shipped", bought, None, handed_over, None, later)

    orders = [order("a", noon, later), order("b", later, ts(2018, 1, 4)), order("c", later, later), order("d", later, None)]
    lines = [(o, i, "p", "s", later, None, None) for o in "abcd" for i in (1, 2)]
    reviews = [("r", "a", 5, None, None, noon, later), ("r", "a", 5, None, None, noon, later), ("q", "a", 2, None, None, noon, ts(2018, 1, 2))]
    tables = sales_tables(spark, lines, orders, [], [], reviews)
    events = sellers.purchases_and_reviews(tables.lines, tables.orders, tables.reviews)
    known = {r.order_id: (r.known_reviews, r.rating) for r in sellers.seller_rating_at_purchase(events).collect()}
    assert known == {"a": (0, None), "b": (1, 2.0), "c": (1, 2.0), "d": (1, 2.0)}
    peak = sellers.seller_open_order_peak(tables.lines, tables.orders).first()
    assert tuple(peak) == ("s", 2, 1, noon)


# ---------------------------------------------------------------- turnover from sketches


# ---------------------------------------------------------------- claims


def test_claims_are_traced_to_open_risks(spark, folder):
    led = read_ledgers(spark, folder)
    claims, assumptions, gaps, disputes = (t.collect() for t in (led.claims, led.assumptions, led.gaps, led.contradictions))

    def ids(text):
        return {p.strip() for p in (text or "").split(";")} - {""}

    open_gaps = {g.gap_id for g in gaps if g.status != "closed"}
    expected = []
    for c in claims:
        found_gaps = sorted({a.data_gap for a in assumptions if a.assumption_id in ids(c.assumption_ids)} & open_gaps)
        cited = ids(c.source_ids)
        found = sorted({d.contradiction_id for d in disputes if d.status != "resolved" and {d.source_a, d.source_b} & cited})
        expected.append({"claim_id": c.claim_id, "open_gaps": found_gaps, "open_contradictions": found, "at_risk": bool(found_gaps or found)})
    traced = quality.claim_risk_trace(spark, folder)
    assert_same_rows(dicts(traced), expected, traced.columns)
    assert any(r["at_risk"] for r in expected) and not all(r["at_risk"] for r in expected)
