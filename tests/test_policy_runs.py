"""Policy files, the decision run that follows one, and the action plan per band."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pytest

from shelfwise.operators import reports
from shelfwise.plans import decisions
from shelfwise.policy import DEFAULT_POLICY, policy_from_file_text, policy_from_json

EXAMPLE = Path(decisions.__file__).parents[1] / "policies" / "bed_bath_table.json"
INVALID = {
    "a key is missing": lambda p: p.pop("thresholds"),
    "a threshold is missing": lambda p: p["thresholds"].pop("gap_ratio"),
    "a weight is missing": lambda p: p["scoring_weights"].pop("freight"),
    "a further weight": lambda p: p["scoring_weights"].update(margin=0.0),
    "weights beyond 1": lambda p: p["scoring_weights"].update(gmv=0.2500001),
    "nothing to compare with": lambda p: p.update(benchmark_categories=[]),
    "compared with itself": lambda p: p["benchmark_categories"].append("bed_bath_table"),
    "lists every row": lambda p: p["thresholds"].update(delist_percentile=1),
    "lists no row": lambda p: p["thresholds"].update(delist_percentile=0),
}


def test_policy_file_sets_every_field():
    policy = policy_from_json(EXAMPLE.read_text())
    assert policy == policy_from_file_text(EXAMPLE.read_text())
    assert (policy.main_category, policy.delist_percentile, policy.weight("freight")) == ("bed_bath_table", 0.1, 0.25)
    given = json.loads(EXAMPLE.read_text())
    given |= {"main_category": "housewares", "benchmark_categories": ["bed_bath_table", "furniture_decor"], "note": "further keys are fine"}
    given["scoring_weights"] = dict(DEFAULT_POLICY.weights)
    given["thresholds"]["delist_percentile"] = 0.15
    given["promotion_windows"] |= {"event_start": "2017-11-20", "event_end": "2017-11-26"}
    assert policy_from_json(json.dumps(given)).fingerprint == DEFAULT_POLICY.fingerprint


@pytest.mark.parametrize("fault", INVALID)
def test_invalid_policy_is_refused_before_any_write(spark, sf0001, tmp_path, fault):
    given = json.loads(EXAMPLE.read_text())
    INVALID[fault](given)
    (tmp_path / "policy.json").write_text(json.dumps(given))
    with pytest.raises(ValueError):
        decisions.policy_decision_run(spark, sf0001, str(tmp_path / "policy.json"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_run_follows_the_policy_file(spark, sf001, tmp_path):
    rows = {r.tbl: (r.rows, r.gmv) for r in decisions.policy_decision_run(spark, sf001, output_dir=str(tmp_path)).collect()}
    assert set(rows) == set(decisions.DECISION_TABLES)
    stored = {name: spark.read.parquet(f"{tmp_path}/{name}").collect() for name in decisions.DECISION_TABLES}
    policy = policy_from_json(EXAMPLE.read_text())
    gmv = {name: sum(r.gmv or 0 for r in table) for name, table in stored.items() if name != "pricing"}
    gmv["pricing"] = sum(dict((r.price_band, r.base_gmv) for r in stored["pricing"]).values())
    for name, (count, total) in rows.items():
        assert count == len(stored[name]) and total == pytest.approx(gmv[name])
    assert rows["scorecard"][1] == pytest.approx(sum(r.gmv for r in stored["band_matrix"] if r.cat == "bed_bath_table"))
    assert rows["delist"][0] == decisions.delist_list(spark, sf001, policy).count()
    manifest = json.loads((tmp_path / "manifest" / "run.json").read_text())
    raw = EXAMPLE.read_bytes()
    assert manifest["policy_file"] == {"path": EXAMPLE.as_uri(), "sha256": hashlib.sha256(raw).hexdigest(), "bytes": len(raw)}


def test_action_plan_rules(spark):
    def frame(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    bands = ("low", "mid", "mid_high", "high")
    matrix = [("housewares", b, 10.0, "undersupplied" if b != "mid_high" else "balanced") for b in bands]
    plan = reports.band_action_plan(
        frame("cat string, price_band string, gmv double, band_verdict string", *matrix, ("toys", "low", 1.0, "balanced")),
        frame("price_band string, verdict string", *[(b, "room_to_raise") for b in bands[:3] * 2]),
        frame("price_band string, gmv double", ("mid", 1.5), ("mid", None)),
        frame("band string", ("high",), ("high",)),
        frame("price_band string, gmv_lift_pct double", ("low", 5.0)),
    )
    assert {tuple(r) for r in plan.collect()} == {
        ("low", 10.0, "undersupplied", "room_to_raise", 0, 0.0, 0, 5.0, "hold_for_traffic"),
        ("mid", 10.0, "undersupplied", "room_to_raise", 2, 1.5, 0, None, "raise"),
        ("mid_high", 10.0, "balanced", "room_to_raise", 0, 0.0, 0, None, "hold"),
        ("high", 10.0, "undersupplied", None, 0, 0.0, 2, None, "hold"),
    }


def test_action_plan_agrees_with_the_modules(spark, sf001, out_dir):
    plan = {r.price_band: r for r in decisions.band_action_plan(spark, sf001, output_dir=out_dir).collect()}
    matrix = decisions.price_band_matrix(spark, sf001).where("cat = 'housewares'").collect()
    assert {b: r.gmv for b, r in plan.items()} == {r.price_band: r.gmv for r in matrix}
    assert sum(r.delist_rows for r in plan.values()) == decisions.delist_list(spark, sf001).count()
    assert sum(r.onboarding_sellers for r in plan.values()) == decisions.onboarding_candidates(spark, sf001).count()
    lifts = {r.price_band: r.gmv_lift_pct for r in decisions.promo_review(spark, sf001).collect()}
    assert all(r.promo_lift_pct == lifts.get(b) for b, r in plan.items())
