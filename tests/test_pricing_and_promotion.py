"""Pricing grid against the published band figures, and promotion edge cases."""

from __future__ import annotations

import math


from shelfwise.operators import pricing, promotion
from shelfwise.policy import Policy
from tests.helpers import fact_rows, margins, ts

# Band GMV of the published housewares run and its published GP changes
# (elasticity -0.8, -1.2, -1.6) at -5% and +5%.
PUBLISHED = {
    "low": (18866.50, 3773.30, (-22.0, -20.5, -19.0), (20.0, 17.5, 15.0)),
    "mid": (70952.24, 19866.63, (-14.6, -12.9, -11.3), (13.1, 10.8, 8.4)),
    "mid_high": (140674.21, 49235.97, (-10.9, -9.1, -7.4), (9.7, 7.4, 5.1)),
    "high": (385135.74, 154054.30, (-9.0, -7.3, -5.5), (8.0, 5.7, 3.5)),
}


def _scorecard(spark, gmv_by_band):
    rows = [(f"p_{b}", "s", b, g) for b, g in gmv_by_band.items()]
    return spark.createDataFrame(rows, "product_id string, seller_id string, price_band string, gmv double")


def test_grid_matches_published_figures(spark):
    sc = _scorecard(spark, {b: v[0] for b, v in PUBLISHED.items()})
    grid = pricing.pricing_scenarios(sc, margins(spark)).collect()
    assert len(grid) == 36
    for r in grid:
        base_gmv, base_gp, down, up = PUBLISHED[r.price_band]
        assert r.base_gmv == base_gmv and r.base_gp == base_gp and r.verdict == "room_to_raise"
        i = {-0.8: 0, -1.2: 1, -1.6: 2}[r.elasticity]
        if r.price_move == "+0%":
            assert r.gp_chg_pct == 0.0 and r.gmv_chg_pct == 0.0 and math.copysign(1, r.gp_chg_pct) > 0
        else:
            want = (down if r.price_move == "-5%" else up)[i]
            # Two published cells are exact ties (-7.25, 5.75) settled by float noise there.
            assert abs(r.gp_chg_pct - want) <= 0.1 + 1e-9
            assert r.gmv_chg_pct == {("-5%", 0): -1.2, ("-5%", 1): 0.7, ("-5%", 2): 2.6, ("+5%", 0): 0.8, ("+5%", 1): -1.3, ("+5%", 2): -3.4}[(r.price_move, i)]


def test_steep_elasticity_makes_a_band_price_sensitive(spark):
    policy = Policy(elasticities=(-0.8, -3.0))
    sc = _scorecard(spark, {"high": 1000.0})
    verdicts = {r.verdict for r in pricing.pricing_scenarios(sc, margins(spark), policy).collect()}
    assert verdicts == {"price_sensitive"}


def test_pivot_has_one_column_per_cell(spark):
    sc = _scorecard(spark, {"low": 100.0, "high": 200.0})
    grid = pricing.pricing_scenarios(sc, margins(spark))
    piv = pricing.pricing_pivot(grid).collect()
    assert len(piv) == 2 and piv[0]["gp_flat_e12"] == 0.0


def test_two_margin_rows_in_one_band_fail(spark):
    bad = margins(spark).union(margins(spark).limit(1))
    try:
        pricing.band_margin_lookup(bad).collect()
    except Exception as e:
        assert "two margin rows" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_event_window_includes_last_second_and_roi(spark):
    rows = [
        ("e1", "p1", "s", 8, 1, ts(2017, 11, 26, 23, 59, 59), "c", 5.0, "low"),  # in the event
        ("e2", "p1", "s", 9, 1, ts(2017, 11, 27, 0, 0, 0), "c", 5.0, "low"),  # after it
        ("b1", "p1", "s", 10, 1, ts(2017, 11, 1), "c", 5.0, "low"),  # baseline
        ("e3", "p2", "s", 200, 1, ts(2017, 11, 21), "c", 5.0, "high"),  # event-only band
    ]
    fact = fact_rows(spark, rows)
    out = {r.price_band: r for r in promotion.promo_review(fact, margins(spark)).collect()}
    low, high = out["low"], out["high"]
    assert low.items == 1 and low.gmv == 8.0 and low.gmv_wk == 2.5 and low.gmv_lift_pct == 220.0
    assert low.incr_gmv == 5.5 and low.incr_gp == 1.1
    assert high.gmv_lift_pct is None and high.incr_gp is None
    # Product p1 is 2.00 cheaper in the event for one unit: ROI = 1.10 / 2.00.
    assert low.promo_roi_total == high.promo_roi_total == 0.55


def test_no_discount_gives_infinite_roi(spark):
    rows = [
        ("e1", "p1", "s", 10, 1, ts(2017, 11, 21), "c", 5.0, "low"),
        ("b1", "p1", "s", 10, 1, ts(2017, 11, 1), "c", 5.0, "low"),
    ]
    r = promotion.promo_review(fact_rows(spark, rows), margins(spark)).first()
    assert r.promo_roi_total == float("inf")
