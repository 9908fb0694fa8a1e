"""The command line lists the jobs and runs one."""

from __future__ import annotations

from shelfwise.__main__ import main
from shelfwise.jobs import registry


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in registry())
    assert "category_decision_run" in out


def test_run_saves_the_result(spark, sf0001, tmp_path):
    code = main(["run", "band_margin_lookup", sf0001, "--save", str(tmp_path / "m"), "--show", "0"])
    assert code == 0 and spark.read.parquet(str(tmp_path / "m")).count() == 4


def test_unknown_job_is_refused(sf0001):
    assert main(["run", "no_such_job", sf0001]) == 2
