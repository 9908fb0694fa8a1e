"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def canon(value, digits: int = 6):
    """A hashable, comparable form of a cell: floats rounded, NaN/inf spelled out."""
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", round(value + 0.0, digits))
    if isinstance(value, Decimal):
        return ("num", round(float(value), digits))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(canon(v, digits) for v in value))
    return ("str", str(value))


def rows_of(records, columns, digits: int = 6):
    return sorted(tuple(canon(r[c], digits) for c in columns) for r in records)


def _close(x, y, tol: float) -> bool:
    if x == y:
        return True
    if x[0] == y[0] == "num":
        return abs(x[1] - y[1]) <= tol + 1e-9 * max(abs(x[1]), abs(y[1]))
    if x[0] == y[0] == "list" and len(x[1]) == len(y[1]):
        return all(_close(a, b, tol) for a, b in zip(x[1], y[1]))
    return False


def assert_same_rows(actual, expected, columns, keys=None, tol: float = 1e-6):
    """Same multiset of rows; numbers equal within ``tol``, rows paired by ``keys`` (default: all columns)."""
    order = list(keys) if keys else list(columns)
    idx = [columns.index(c) for c in order]

    def prepared(records):
        rows = [tuple(canon(r[c], 9) for c in columns) for r in records]
        return sorted(rows, key=lambda row: tuple(row[i] for i in idx) + row)

    a, e = prepared(actual), prepared(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:2]}"
