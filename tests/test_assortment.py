"""Scorecard, delisting and onboarding rules on hand-made fact rows."""

from __future__ import annotations


from shelfwise.operators import assortment
from tests.helpers import fact_rows, ts


def test_months_active_counts_month_boundaries_and_zero_price_is_skipped(spark):
    fact = fact_rows(spark, [
        ("o1", "p", "s", 10, 2, ts(2017, 1, 31, 23, 59, 59), "c", 4.0, "low"),
        ("o2", "p", "s", 0, 5, ts(2017, 2, 1, 0, 0, 0), "c", None, "low"),
    ])
    r = assortment.sku_metrics(fact).first()
    assert r.months_active == 2 and r.items == 2 and r.velocity == 1.0
    assert r.freight_ratio == 0.2 and r.avg_price == 5.0 and r.avg_review == 4.0


def test_single_row_category_scores_its_freight_term(spark):
    fact = fact_rows(spark, [("o1", "p", "s", 10, 2, ts(2017, 1, 1), "solo", 5.0, "low")])
    assert assortment.sku_scorecard(fact).first().score == 0.15


def test_imputation_stays_inside_the_score(spark):
    fact = fact_rows(spark, [
        ("o1", "p1", "s", 10, 2, ts(2017, 1, 1), "c", 4.0, "low"),
        ("o2", "p2", "s", 20, 2, ts(2017, 1, 1), "c", 2.0, "low"),
        ("o3", "p3", "s", 30, 2, ts(2017, 1, 1), "c", None, "mid"),
    ])
    rows = {r.product_id: r for r in assortment.sku_scorecard(fact).collect()}
    assert rows["p3"].avg_review is None and rows["p3"].score is not None
    # p3's review is scored at the median 3.0 (normalised 0.5); it has the top GMV and lowest freight ratio.
    assert rows["p3"].score == 0.625 and rows["p1"].score == 0.25


def _scorecard(spark, rows):
    schema = "cat string, product_id string, seller_id string, price_band string, items long, gmv double, avg_review double, score double"
    return spark.createDataFrame(rows, schema)


def test_delist_interpolated_cutoff_ties_and_reason(spark):
    rows = [("c", f"p{i}", "s", "low", 1, 1.0, 4.0, float(v)) for i, v in enumerate([1, 2, 4, 8])]
    rows.append(("c", "p9", "s", "low", 3, 1.0, 2.5, 8.0))  # poor reviews with enough items
    rows.append(("c", "pn", "s", "low", 5, 1.0, None, 9.0))  # unknown review fails the review rule
    sc = _scorecard(spark, rows)
    out = {r.product_id: r.reason for r in assortment.delist(sc).collect()}
    # 0.15 quantile of 1, 2, 4, 8, 8, 9 interpolates to 1.75: only score 1 is below it.
    assert out == {"p0": "bottom_score", "p9": "poor_reviews"}


def test_delist_keeps_ties_at_the_cutoff(spark):
    sc = _scorecard(spark, [("c", f"p{i}", "s", "low", 1, 1.0, 4.0, 0.5) for i in range(5)])
    assert assortment.delist(sc).count() == 5


def _matrix(spark, verdicts):
    return spark.createDataFrame([("c", b, v) for b, v in verdicts], "cat string, price_band string, band_verdict string")


def test_onboarding_empty_without_undersupplied_band(spark):
    sc = _scorecard(spark, [("c", "p1", "s1", "high", 1, 10.0, 5.0, 0.9)])
    assert assortment.onboarding_candidates(sc, _matrix(spark, [("high", "balanced")])).count() == 0


def test_onboarding_ties_and_best_band(spark):
    sc = _scorecard(spark, [
        ("c", "p1", "s2", "high", 1, 10.0, 5.0, 0.5),
        ("c", "p2", "s1", "high", 1, 6.0, 4.5, 0.4),
        ("c", "p3", "s1", "mid", 1, 4.0, 5.0, 0.9),
        ("c", "p4", "s3", "high", 1, 9.0, 4.4, 0.9),  # below the review floor
        ("c", "p5", "s4", "high", 1, 1.0, None, 0.9),  # unknown review fails the floor
    ])
    m = _matrix(spark, [("high", "undersupplied"), ("mid", "undersupplied")])
    out = assortment.onboarding_candidates(sc, m).orderBy("rank").collect()
    assert [(r.seller_id, r.gmv, r.skus, r.band, r.avg_review) for r in out] == [
        ("s1", 10.0, 2, "mid", 4.75),
        ("s2", 10.0, 1, "high", 5.0),
    ]
