"""What-if evaluation and the revenue reconciliation gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import reconcile, whatif
from shelfwise.plans import catalogue, decisions
from shelfwise.policy import Policy
from shelfwise.sources import schemas

BASE = [("high", 385136.0, 0.40), ("low", 18866.0, 0.20), ("mid", 1000.0, 0.28)]


def _baseline(spark):
    return spark.createDataFrame(BASE, "price_band string, base_gmv_exact double, margin_rate double")


def _scenarios(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_SCENARIOS)


def test_presets_evaluate_to_their_figures(spark):
    rows = [
        ("premium", "high", 385136.0, 0.40, 0.05, -1.2, 0.156, 0.096, 0.0, 0.0),
        ("traffic", "low", 18866.0, 0.20, 0.0, -1.6, 0.156, 0.096, 0.0, 0.0),
        ("promo", "high", 385136.0, 0.40, 0.0, -1.2, 0.156, 0.096, 1.98, 0.02),
    ]
    out = {r.scenario_id: r for r in whatif.whatif_evaluation(_scenarios(spark, rows), _baseline(spark)).collect()}
    p, t, q = out["premium"], out["traffic"], out["promo"]
    assert round(p.scenario_gmv, 2) == 380129.23 and round(p.scenario_gp, 2) == 162912.53
    assert round(p.promo_gmv, 2) == 343636.83 and round(p.promo_gp, 2) == 147272.93
    assert (p.decision, p.caution) == ("raise_gradually", False)
    assert round(t.promo_gmv, 2) == 17054.86 and round(t.promo_gp, 2) == 3410.97
    assert t.gp_delta_pct == 0.0 and (t.decision, t.caution) == ("delist_skus", False)
    assert round(q.promo_gmv, 2) == 1016775.06 and round(q.promo_gp, 2) == 394259.72
    assert q.decision == "favor_traffic"


def test_every_scenario_lands_in_exactly_one_output(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        ("ok", "mid", None, None, 0.05, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("band_null", None, None, None, 0.05, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("band_case", "High", None, None, 0.05, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("nan", "mid", nan, None, 0.05, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("inf", "mid", None, None, inf, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("null_move", "mid", None, None, None, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("neg_base", "mid", -5.0, None, 0.05, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("margin", "mid", None, 0.9, 0.05, -0.8, 0.1, 0.5, 0.0, 0.0),
        ("affected", "mid", None, None, 0.05, -0.8, 0.1, 1.5, 0.0, 0.0),
        ("delist", "mid", None, None, 0.05, -0.8, 0.6, 0.5, 0.0, 0.0),
        ("discount", "mid", None, None, 0.05, -0.8, 0.1, 0.5, 0.0, 0.7),
        ("floor", "mid", None, None, 0.5, -3.0, 0.1, 0.5, 0.0, 0.0),
    ]
    sc = _scenarios(spark, rows)
    valid = {r.scenario_id: r for r in whatif.whatif_evaluation(sc, _baseline(spark)).collect()}
    rejected = {r.scenario_id: r.reason for r in whatif.scenario_rejects(sc, _baseline(spark)).collect()}
    assert set(valid) == {"ok", "floor"} and valid["floor"].volume_factor == 0.0
    assert rejected == {
        "band_null": "unknown_band", "band_case": "unknown_band", "nan": "not_finite", "inf": "not_finite",
        "null_move": "not_finite", "neg_base": "base", "margin": "margin", "affected": "affected_share",
        "delist": "delist_share", "discount": "discount",
    }


def _recon(spark, matrix_gmv, sc_gmv, pricing_gmv, promo_gmv, truth_full, truth_window, tol=0.01):
    main = F.lit("housewares")
    matrix = spark.createDataFrame([("housewares", g) for g in matrix_gmv], "cat string, gmv double")
    sc = spark.createDataFrame([(b, g) for b, g in sc_gmv], "price_band string, gmv double").withColumn("cat", main)
    grid = spark.createDataFrame([(b, g) for b, g in pricing_gmv], "price_band string, base_gmv double")
    grid = grid.dropDuplicates(["price_band"]).withColumn("cat", main)
    promo = spark.createDataFrame([(g,) for g in promo_gmv], "gmv double").withColumn("cat", main)
    totals = spark.createDataFrame([("housewares", truth_full, truth_window)], "cat string, full_period double, promotion_window double")
    totals = totals.select("cat", F.col("full_period").cast("decimal(22,2)"), F.col("promotion_window").cast("decimal(22,2)"))
    modules = {
        "band_matrix": ("full_period", matrix, "gmv"),
        "scorecard": ("full_period", sc, "gmv"),
        "pricing": ("full_period", grid, "base_gmv"),
        "promotion": ("promotion_window", promo, "gmv"),
    }
    groups = spark.range(1).select(main.alias("cat"))
    return reconcile.reconcile(totals, modules, groups, tol).collect()


def test_reconciliation_fixture_passes_with_repeated_pricing_rows(spark):
    rows = _recon(spark, [100.0], [("low", 40.0), ("high", 60.0)], [("low", 40.0), ("low", 40.0), ("high", 60.0), ("high", 60.0)], [12.0, 8.0], 100.0, 20.0)
    assert len(rows) == 4 and all(r.passed for r in rows)


def test_reconciliation_tolerance_is_exact_in_decimal(spark):
    ok = _recon(spark, [100.01], [("low", 100.0)], [("low", 100.0)], [20.0], 100.0, 20.0)
    assert all(r.passed for r in ok)
    bad = _recon(spark, [100.02], [("low", 100.0)], [("low", 100.0)], [], 100.0, 20.0)
    failed = {r.module for r in bad if not r.passed}
    assert failed == {"band_matrix", "promotion"}


def test_failed_gate_writes_nothing(spark, sf0001, tmp_path, monkeypatch):
    out = tmp_path / "run"

    def always_fail(rows):
        raise reconcile.ReconciliationError("forced")

    monkeypatch.setattr(reconcile, "require_passed", always_fail)
    with pytest.raises(reconcile.ReconciliationError):
        decisions.category_decision_run(spark, sf0001, Policy(), str(out))
    assert not out.exists() or not any(os.scandir(out))


def _doubled(build):
    """``build`` with a fault made up for the test: it counts all GMV twice."""
    return lambda *args: build(*args).withColumn("gmv", F.col("gmv") * 2)


def test_wrong_gmv_stops_both_runs_before_they_write(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(decisions, "matrix_of", _doubled(decisions.matrix_of))
    monkeypatch.setattr(catalogue.bands, "band_matrix_from_skus", _doubled(catalogue.bands.band_matrix_from_skus))
    monkeypatch.setattr(catalogue.assortment, "score_skus", _doubled(catalogue.assortment.score_skus))
    for job in (decisions.category_decision_run, catalogue.catalogue_band_matrix, catalogue.catalogue_sku_scorecard):
        out = tmp_path / job.__name__
        with pytest.raises(reconcile.ReconciliationError):
            job(spark, sf0001, Policy(), output_dir=str(out))
        assert not out.exists()
