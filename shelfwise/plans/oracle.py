"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement lives in ``sql/<query>.sql`` beside this module and reads
views named like the tables (``order_lines``, ``shop_orders``, ...).  The
tests run them over the same Parquet files and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
