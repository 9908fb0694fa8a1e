"""Replacements for delisted rows, other scoring weights and changed decisions, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import assortment, delisting
from shelfwise.plans import catalogue, changes, decisions
from shelfwise.plans.common import catalogue_fact
from shelfwise.policy import DEFAULT_POLICY, Policy
from tests.conftest import data_root

KEY = ("cat", *assortment.SKU_KEY)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request) -> str:
    return str(data_root() / request.param)


@pytest.fixture(scope="module")
def skus(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("skus") / "rows")
    assortment.sku_metrics(catalogue_fact(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def key(row) -> tuple:
    return tuple(row[c] for c in KEY)


def test_replacements_equal_a_search_of_all_offers(spark, folder, skus):
    judged = assortment.delist_reasons(assortment.score_skus(skus)).collect()
    offers = defaultdict(list)
    for r in judged:
        if r.reason is None and r.avg_price is not None and r.score is not None:
            offers[r.cat, r.price_band].append(r)
    expected = {}
    for r in judged:
        if r.reason is not None:
            near = (None,) * 4
            if r.avg_price is not None and offers[r.cat, r.price_band]:
                best = min(
                    offers[r.cat, r.price_band],
                    key=lambda o: (abs(round(o.avg_price * 100) - round(r.avg_price * 100)), -o.score, o.product_id, o.seller_id),
                )
                near = (best.product_id, best.seller_id, best.avg_price, best.score)
            expected[key(r)] = (r.avg_price, *near)
    found = catalogue.delist_replacements(spark, folder).collect()
    assert len(found) == len(expected)
    assert {key(r): tuple(r)[4:] for r in found} == expected


def test_replacement_ties_and_gaps(spark):
    columns = "cat string, product_id string, seller_id string, price_band string, avg_price double, score double, reason string"
    rows = [
        ("c", "gone", "s", "low", 10.0, 0.1, "bottom_score"),
        ("c", "below", "s", "low", 9.9, 0.5, None),
        ("c", "above", "t", "low", 10.1, 0.5, None),
        ("c", "above", "s", "low", 10.1, 0.5, None),
        ("c", "unscored", "s", "low", 10.0, None, None),
        ("c", "unpriced", "s", "low", None, 0.1, "bottom_score"),
        ("c", "alone", "s", "high", 200.0, 0.1, "poor_reviews"),
    ]
    found = {r.product_id: tuple(r)[5:] for r in delisting.delist_replacements(spark.createDataFrame(rows, columns)).collect()}
    nothing = (None,) * 4
    assert found == {"gone": ("above", "s", 10.1, 0.5), "unpriced": nothing, "alone": nothing}


def test_every_weight_trial_lists_what_the_delisting_rule_lists(spark, folder, skus):
    trials = delisting.weight_trials()
    assert len(trials) == 84 and all(abs(sum(t.values()) - 1) < 1e-9 for t in trials)
    few = delisting.weight_trials(5)
    listed = defaultdict(int)
    for trial in few:
        policy = Policy(weights=tuple(trial.items()))
        for r in assortment.delist(assortment.score_skus(skus, policy), policy).collect():
            listed[key(r)] += 1
    standard = {key(r): r.reason for r in assortment.delist_reasons(assortment.score_skus(skus)).collect()}
    found = {key(r): (r.times_listed, r.standard_reason) for r in delisting.delist_weight_sensitivity(skus, steps=5).collect()}
    assert found == {k: (listed[k], reason) for k, reason in standard.items()}
    assert all(n == len(few) for n, reason in found.values() if reason == "poor_reviews")


def test_changes_equal_two_separate_runs(spark, folder, tmp_path):
    date = F.lit("2018-06-01").cast("timestamp_ntz")
    known = {"shop_orders": "order_delivered_customer_date", "order_reviews": "review_answer_timestamp"}
    for name in decisions.RUN_INPUTS:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table = table.where(F.col(known[name]) < date) if name in known else table
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    def decided(tables: str) -> dict:
        main = DEFAULT_POLICY.main_category
        found = {("band_matrix", r.cat, r.price_band, "", ""): r.band_verdict for r in decisions.price_band_matrix(spark, tables).collect()}
        found |= {("pricing", main, r.price_band, "", ""): r.verdict for r in decisions.pricing_scenarios(spark, tables).collect()}
        found |= {("delist", main, r.price_band, r.product_id, r.seller_id): r.reason for r in decisions.delist_list(spark, tables).collect()}
        return found | {("onboarding", main, "", "", r.seller_id): r.band for r in decisions.onboarding_candidates(spark, tables).collect()}

    before, after = decided(str(tmp_path)), decided(folder)
    expected = {(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    report = changes.decision_change_report(spark, folder, output_dir=str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == expected and expected
    assert (tmp_path / "out" / "decision_changes").is_dir()


def test_changes_are_not_written_when_revenue_disagrees(spark, folder, tmp_path, monkeypatch):
    real = changes.bands.band_matrix_from_skus
    monkeypatch.setattr(changes.bands, "band_matrix_from_skus", lambda *a: real(*a).withColumn("gmv", F.col("gmv") + 1))
    with pytest.raises(changes.reconcile.ReconciliationError):
        changes.decision_change_report(spark, folder, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_windows_do_not_move_with_the_time_zone():
    program = f"""
from pyspark.sql import SparkSession
from shelfwise.functions.calendar import in_window
import datetime as dt
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
days = spark.sql("SELECT explode(array(timestamp_ntz'2017-11-19 16:00:00', timestamp_ntz'2017-11-26 23:00:00')) AS ts")
print([r[0] for r in days.select(in_window("ts", ({dt.date(2017, 11, 20)!r}, {dt.date(2017, 11, 27)!r}))).collect()])
""".replace("datetime.date", "dt.date")
    where = Path(__file__).parents[1]
    done = subprocess.run([sys.executable, "-c", program], cwd=where, env={**os.environ, "TZ": "Asia/Tokyo"}, capture_output=True, text=True, timeout=120)
    assert done.stdout.strip() == "[False, True]", done.stderr
