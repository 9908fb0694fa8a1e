"""Revenue reconciliation and run statistics.

GMV is recomputed straight from the fact table and compared, in exact
decimal, with the GMV every decision table implies.  A failed row stops the
run before anything is written.  Only the handful of reconciliation rows
ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import in_window
from shelfwise.functions.numeric import MONEY, as_double
from shelfwise.policy import DEFAULT_POLICY, Policy

RECON_COLUMNS = ("module", "scope", "truth", "value", "diff", "passed")


class ReconciliationError(RuntimeError):
    """Raised when a module's GMV disagrees with the fact table."""


def control_totals(fact: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Per group: full-period and event-window GMV from the fact (0 when empty), in one pass."""
    price = F.col("price").cast(MONEY)
    return fact.groupBy(*by).agg(
        F.coalesce(F.sum(price), F.lit(0).cast(MONEY)).alias("full_period"),
        F.coalesce(F.sum(F.when(in_window("ts", policy.event_window), price)), F.lit(0).cast(MONEY)).alias("promotion_window"),
    )


def module_totals(name: str, scope: str, df: DataFrame, gmv: str, by: Sequence[str] = ("cat",)) -> DataFrame:
    """Sum of a module's GMV column per group, labelled with module and scope."""
    return df.groupBy(*by).agg(F.sum(F.col(gmv).cast(MONEY)).alias("value")).select(
        *by, F.lit(name).alias("module"), F.lit(scope).alias("scope"), "value"
    )


def reconcile(
    totals: DataFrame,
    modules: Mapping[str, tuple[str, DataFrame, str]],
    groups: DataFrame,
    tolerance: float = DEFAULT_POLICY.tolerance,
    by: Sequence[str] = ("cat",),
) -> DataFrame:
    """One row per group and module: truth, value, diff and passed (|diff| <= tolerance, decimal).

    ``modules`` maps module name to (scope, table, gmv column).  ``groups``
    lists the groups to check; a group missing from a module counts as 0.
    """
    parts = [module_totals(name, scope, df, col, by) for name, (scope, df, col) in modules.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    names = F.array(
        *[F.struct(F.lit(n).alias("module"), F.lit(s).alias("scope")) for n, (s, _, _) in modules.items()]
    )
    grid = groups.select(*by).distinct().select(*by, F.explode(names).alias("_m")).select(
        *by, "_m.module", "_m.scope"
    )
    truth = totals.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("full_period").alias("scope"), F.col("full_period").alias("truth")),
                F.struct(F.lit("promotion_window").alias("scope"), F.col("promotion_window").alias("truth")),
            )
        ).alias("_t"),
    ).select(*by, "_t.scope", "_t.truth")
    tol = F.lit(str(tolerance)).cast("decimal(20,6)")
    joined = (
        grid.join(truth, [*by, "scope"], "left")
        .join(values.drop("scope"), [*by, "module"], "left")
        .select(
            *by,
            "module",
            "scope",
            F.round(F.coalesce(F.col("truth"), F.lit(0)), 2).alias("_truth"),
            F.round(F.coalesce(F.col("value"), F.lit(0)), 2).alias("_value"),
        )
    )
    diff = F.col("_value") - F.col("_truth")
    return joined.select(
        *by,
        "module",
        "scope",
        as_double("_truth").alias("truth"),
        as_double("_value").alias("value"),
        as_double(diff).alias("diff"),
        (F.abs(diff) <= tol).alias("passed"),
    )


def require_passed(recon: DataFrame) -> list:
    """Collect the (few) reconciliation rows; raise if any failed."""
    rows = recon.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise ReconciliationError(f"GMV reconciliation failed: {failed}")
    return rows


def run_statistics(scoped_lines: DataFrame, fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct in-scope orders, fact rows and the row count of each decision table, as metric rows.

    Counts are computed by Spark as one aggregate per table and unioned;
    nothing row-level reaches the driver.
    """
    parts = [
        scoped_lines.agg(F.count_distinct("order_id").alias("value")).select(F.lit("orders_in_scope").alias("metric"), "value"),
        fact.agg(F.count(F.lit(1)).alias("value")).select(F.lit("fact_rows").alias("metric"), "value"),
    ]
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(f"{name}_rows").alias("metric"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("bigint").alias("value"))
