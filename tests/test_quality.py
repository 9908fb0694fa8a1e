"""Ledger audit checks, id-list parsing and file fingerprints."""

from __future__ import annotations

import hashlib

from shelfwise.functions.ids import id_set
from shelfwise.operators import quality
from shelfwise.sources import schemas
from shelfwise.sources.sinks import EMPTY_SHA256, fingerprint_files


def test_id_lists_are_cleaned(spark):
    df = spark.createDataFrame([(" S1; ;S2;S1",), (None,), ("\tS3;s3",), ("   ",)], "ids string")
    got = [r[0] for r in df.select(id_set("ids")).collect()]
    assert got == [["S1", "S2"], [], ["S3", "s3"], []]
    assert [r.ids_set for r in quality.split_ids(df, "ids").collect()] == got


def _ledgers(spark):
    # Made-up ledger rows for the test, with one planted fault per check.
    sources = spark.createDataFrame(
        [("S1", "t", "p", "2020", "http://a", "1", None), ("S1", "t", "p", "2020", "http://b", "1", None),
         (None, "t", "p", "2020", "http://c", "1", None), ("S2", "t", "p", "2020", " \t", "1", None)],
        schemas.EVIDENCE_SOURCES,
    )
    claims = spark.createDataFrame(
        [("C1", "s", "fact", "S1;S9; S8", "A1", "ok", "2020-01-01"), ("C2", "s", "fact", None, " ", "ok", "2020-01-01"),
         ("C3", "s", "fact", "S2", "A7", "ok", "2020-01-01")],
        schemas.EVIDENCE_CLAIMS,
    )
    assumptions = spark.createDataFrame([("A1", "n", "b", "s", None)], schemas.EVIDENCE_ASSUMPTIONS)
    gaps = spark.createDataFrame([(f"G{i}", "d", "i", "o", "s") for i in range(14)], schemas.EVIDENCE_GAPS)
    contradictions = spark.createDataFrame([(f"K{i}", "t", "S1", "x", "r", "s") for i in range(6)], schemas.EVIDENCE_CONTRADICTIONS)
    return sources, claims, assumptions, gaps, contradictions


def test_each_planted_fault_is_found(spark):
    rows = {tuple(r) for r in quality.ledger_violations(*_ledgers(spark)).collect()}
    assert rows == {
        ("duplicate_key", "evidence_sources", "S1", "2"),
        ("null_key", "evidence_sources", None, None),
        ("unsupported", "evidence_claims", "C2", None),
        ("unknown_source", "evidence_claims", "C1", "S8;S9"),
        ("unknown_assumption", "evidence_claims", "C3", "A7"),
        ("blank_url", "evidence_sources", "S2", None),
        ("count_mismatch", "evidence_assumptions", None, "expected=7 actual=1"),
    }


def test_fingerprints_match_hashlib_and_list_empty_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    files = {"a.bin": b"hello", "sub/b.bin": b"\x00" * 1000, "empty.bin": b""}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    got = [tuple(r) for r in fingerprint_files(spark, str(tmp_path)).collect()]
    want = sorted((n, hashlib.sha256(d).hexdigest(), len(d)) for n, d in files.items())
    assert got == want and dict((p, h) for p, h, _ in got)["empty.bin"] == EMPTY_SHA256


def test_ingest_rules_pick_the_first_failure(spark):
    df = spark.createDataFrame(
        [(None, 0, "p", "s", None, None, None), ("o", 0, "p", "s", None, None, None), ("o", 1, "p", "s", None, None, None)],
        schemas.ORDER_LINES,
    )
    got = [r.failed_rule for r in quality.classify_rows(df, quality.INGEST_RULES["order_lines"]).collect()]
    assert got == ["missing_order_id", "order_item_id_below_1", None]


def test_clean_ledgers_pass_and_get_a_manifest(spark, tmp_path):
    import json

    from shelfwise.plans import quality as jobs

    # Made-up ledgers that satisfy every check.
    tables = {
        "evidence_sources": spark.createDataFrame([("S1", "t", "p", "2020", "http://a", "1", None)], schemas.EVIDENCE_SOURCES),
        "evidence_claims": spark.createDataFrame([("C1", "s", "fact", "S1", "A1", "ok", "2020-01-01")], schemas.EVIDENCE_CLAIMS),
        "evidence_assumptions": spark.createDataFrame([(f"A{i}", "n", "b", "s", None) for i in range(1, 8)], schemas.EVIDENCE_ASSUMPTIONS),
        "evidence_gaps": spark.createDataFrame([(f"G{i}", "d", "i", "o", "s") for i in range(14)], schemas.EVIDENCE_GAPS),
        "evidence_contradictions": spark.createDataFrame([(f"K{i}", "t", "S1", "x", "r", "s") for i in range(6)], schemas.EVIDENCE_CONTRADICTIONS),
    }
    folder = tmp_path / "ledgers"
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    out = tmp_path / "audit"
    assert jobs.evidence_ledger_audit(spark, str(folder), str(out)).count() == 0
    manifest = json.loads((out / "manifest.json").read_text())
    assert manifest["status"] == "passed" and manifest["counts"]["evidence_gaps"] == 14
    hashes = spark.read.json(str(out / "ledger_fingerprints")).collect()
    assert len(hashes) == 5 and all(len(r.sha256) == 64 for r in hashes)


def test_failed_audit_writes_nothing(spark, sf0001, tmp_path, monkeypatch):
    from shelfwise.plans import quality as jobs
    from shelfwise.sources import sinks

    monkeypatch.setattr(sinks, "shared_folder", lambda spark: str(tmp_path / "shared"))
    assert jobs.evidence_ledger_audit(spark, sf0001, str(tmp_path / "audit")).count() > 0
    assert not list(tmp_path.iterdir())


def test_ledgers_from_csv_and_a_json_array(spark, tmp_path):
    import json

    from shelfwise.sources.tables import read_ledgers

    # Made-up ledger files in the layout the research team keeps: CSV tables and a JSON array.
    (tmp_path / "evidence_sources.csv").write_text(
        'source_id,title,publisher,published_at,url,source_tier,notes\nS1,"Report, 2020",P,2020-05,http://a,1,\n'
    )
    (tmp_path / "evidence_claims.csv").write_text(
        "claim_id,statement,claim_type,source_ids,assumption_ids,status,updated_at\nC1,s,fact,S1; S1,A1,ok,2020-01-01\n"
    )
    (tmp_path / "evidence_gaps.csv").write_text("gap_id,description,impact,owner,status\nG1,d,i,o,open\n")
    (tmp_path / "evidence_contradictions.csv").write_text(
        "contradiction_id,topic,source_a,source_b,resolution,status\nK1,t,S1,free text,r,closed\n"
    )
    (tmp_path / "evidence_assumptions.json").write_text(json.dumps([
        {"assumption_id": "A1", "name": "n", "base": "0.2", "sensitivity": "s", "data_gap": "G1"},
        {"assumption_id": "A2", "name": "n", "base": "0.3", "sensitivity": "s"},
    ]))
    led = read_ledgers(spark, str(tmp_path), "csv", assumptions_fmt="json")
    assert led.sources.first().title == "Report, 2020"
    assert {r.assumption_id: r.data_gap for r in led.assumptions.collect()} == {"A1": "G1", "A2": None}
    rows = {tuple(r) for r in quality.ledger_violations(led.sources, led.claims, led.assumptions, led.gaps, led.contradictions).collect()}
    assert ("count_mismatch", "evidence_assumptions", None, "expected=7 actual=2") in rows
    assert not any(r[0] in ("unknown_source", "unknown_assumption", "unsupported") for r in rows)
