"""Data-quality checks: research-ledger audit, raw-table key audit and ingest validation.

Checks return violation rows ``(check_name, tbl, key, detail)`` so that any
table and key can be audited and the results unioned; a pass is an empty
result.  Every check is a grouped aggregate or an anti-join, distributed
like any other Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ids import id_set, strip_unicode

VIOLATION_COLUMNS = ("check_name", "tbl", "key", "detail")


def _violation(df: DataFrame, check: str, tbl: str, key: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(check).alias("check_name"),
        F.lit(tbl).alias("tbl"),
        key.cast("string").alias("key"),
        detail.cast("string").alias("detail"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys(df: DataFrame, key: str, tbl: str) -> DataFrame:
    """NULL keys (key NULL) and keys occurring more than once (detail = occurrences)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    nulls = _violation(counts.filter(F.col(key).isNull()), "null_key", tbl, F.lit(None), F.lit(None))
    dups = _violation(
        counts.filter(F.col(key).isNotNull() & (F.col("_n") > 1)), "duplicate_key", tbl, F.col(key), F.col("_n")
    )
    return nulls.unionByName(dups)


def split_ids(df: DataFrame, col: str, sep: str = ";", alias: str | None = None) -> DataFrame:
    """Parse a separator-joined id list into a clean, sorted array column."""
    return df.withColumn(alias or f"{col}_set", id_set(col, sep))


def check_supported(claims: DataFrame, key: str, ref_cols: Sequence[str], tbl: str) -> DataFrame:
    """Claims whose every reference list is empty."""
    empty = F.lit(True)
    for c in ref_cols:
        empty = empty & (F.size(F.col(c)) == 0)
    return _violation(claims.filter(empty), "unsupported", tbl, F.col(key), F.lit(None))


def check_references(
    claims: DataFrame, key: str, ref_col: str, parent: DataFrame, parent_key: str, check: str, tbl: str
) -> DataFrame:
    """Per claim, the referenced ids that match no parent id exactly, sorted and joined by ';'.

    Claims are exploded to (claim, id) pairs and anti-joined with the parent
    keys, then regrouped by claim and its id list (rows with the same claim
    and list give the same violation).  A claim's list is short, so
    collecting its unknown ids is bounded.
    """
    pairs = claims.select(
        F.col(key).alias("_claim"), F.col(ref_col).alias("_list"), F.explode(F.col(ref_col)).alias("_id")
    )
    known = parent.select(F.col(parent_key).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    unknown = pairs.join(known, "_id", "left_anti")
    per_claim = unknown.groupBy("_claim", "_list").agg(F.array_join(F.array_sort(F.collect_set("_id")), ";").alias("_ids"))
    return _violation(per_claim, check, tbl, F.col("_claim"), F.col("_ids"))


def check_not_blank(df: DataFrame, key: str, col: str, tbl: str, check: str = "blank_url") -> DataFrame:
    """Rows whose column is NULL or only white space (any Unicode white space)."""
    blank = F.col(col).isNull() | (F.length(strip_unicode(col)) == 0)
    return _violation(df.filter(blank), check, tbl, F.col(key), F.lit(None))


def check_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Tables whose row count differs from the expected one (detail 'expected=E actual=A')."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias("tbl"), "_n", F.lit(n).alias("_e"))
        for name, n in expected.items()
    ]
    counts = union_all(parts).filter(F.col("_n") != F.col("_e"))
    return counts.select(
        F.lit("count_mismatch").alias("check_name"),
        "tbl",
        F.lit(None).cast("string").alias("key"),
        F.format_string("expected=%d actual=%d", F.col("_e"), F.col("_n")).alias("detail"),
    )


EXPECTED_LEDGER_COUNTS = {"evidence_contradictions": 6, "evidence_gaps": 14, "evidence_assumptions": 7}


def ledger_violations(
    sources: DataFrame,
    claims: DataFrame,
    assumptions: DataFrame,
    gaps: DataFrame,
    contradictions: DataFrame,
    expected_counts: Mapping[str, int] = EXPECTED_LEDGER_COUNTS,
) -> DataFrame:
    """All ledger checks, one row per distinct violation."""
    parsed = claims.select(
        "claim_id",
        id_set("source_ids").alias("source_set"),
        id_set("assumption_ids").alias("assumption_set"),
    )
    parts = [
        check_keys(sources, "source_id", "evidence_sources"),
        check_keys(claims, "claim_id", "evidence_claims"),
        check_keys(contradictions, "contradiction_id", "evidence_contradictions"),
        check_keys(gaps, "gap_id", "evidence_gaps"),
        check_supported(parsed, "claim_id", ["source_set", "assumption_set"], "evidence_claims"),
        check_references(parsed, "claim_id", "source_set", sources, "source_id", "unknown_source", "evidence_claims"),
        check_references(
            parsed, "claim_id", "assumption_set", assumptions, "assumption_id", "unknown_assumption", "evidence_claims"
        ),
        check_not_blank(sources, "source_id", "url", "evidence_sources"),
        check_counts(
            {"evidence_contradictions": contradictions, "evidence_gaps": gaps, "evidence_assumptions": assumptions},
            expected_counts,
        ),
    ]
    return union_all(parts).distinct()


def audit_summary(tables: Mapping[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Row count of each ledger and the number of violations, as (item, value) rows."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("value")).select(F.lit(n).alias("item"), "value") for n in tables]
    parts.append(violations.agg(F.count(F.lit(1)).alias("value")).select(F.lit("violations").alias("item"), "value"))
    return union_all(parts)


def audit_status(tables: Mapping[str, DataFrame], violations: DataFrame) -> DataFrame:
    """One row with the row count of each ledger, the number of violations, the failed checks and the verdict."""
    found = violations.agg(
        F.count(F.lit(1)).alias("errors"), F.array_sort(F.collect_set("check_name")).alias("failed_checks")
    )
    counts = union_all(
        [tables[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("ledger"), "n") for n in tables]
    ).agg(F.map_from_entries(F.collect_list(F.struct("ledger", "n"))).alias("rows"))
    names = ("claims", "sources", "contradictions", "gaps", "assumptions")
    sizes = [F.element_at("rows", next(n for n in tables if n.endswith(name))).alias(name) for name in names]
    status = F.when(F.col("errors") == 0, "passed").otherwise("failed").alias("status")
    return counts.join(found, F.lit(True)).select(status, *sizes, "errors", "failed_checks")


def raw_key_audit(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Key and reference faults of the raw marketplace tables, one row per distinct fault."""
    line_key = F.concat_ws("#", F.col("order_id"), F.col("order_item_id").cast("string"))
    dup = (
        lines.groupBy("order_id", "order_item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    order_ids = orders.select("order_id").distinct()
    orphan_lines = lines.join(order_ids, "order_id", "left_anti")
    product_ids = products.select("product_id").distinct()
    missing = lines.select("product_id").distinct().join(product_ids, "product_id", "left_anti")
    orphan_reviews = reviews.join(order_ids, "order_id", "left_anti")
    shared = (
        reviews.groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("_n"))
        .filter(F.col("_n") > 1)
    )
    names = categories.select("product_category_name").distinct()
    per_name = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("_n"))
    untranslated = per_name.filter(F.col("product_category_name").isNotNull()).join(
        F.broadcast(names), "product_category_name", "left_anti"
    )
    null_cat = per_name.filter(F.col("product_category_name").isNull() & (F.col("_n") > 0))
    parts = [
        _violation(dup, "duplicate_line", "order_lines", line_key, F.col("_n")),
        _violation(orphan_lines, "orphan_line", "order_lines", line_key, F.lit(None)),
        _violation(missing, "missing_product", "order_lines", F.col("product_id"), F.lit(None)),
        _violation(orphan_reviews, "orphan_review", "order_reviews", F.col("review_id"), F.col("order_id")),
        _violation(shared, "shared_review_id", "order_reviews", F.col("review_id"), F.col("_n")),
        _violation(untranslated, "untranslated_category", "products", F.col("product_category_name"), F.col("_n")),
        _violation(null_cat, "null_category", "products", F.lit(None), F.col("_n")),
    ]
    return union_all(parts).distinct()


def order_status_profile(orders: DataFrame, lines: DataFrame, delivered_status: str = "delivered") -> DataFrame:
    """Per stored order status: orders, orders with lines, their lines and exact GMV, and the delivered flag.

    Lines are aggregated per order before joining, so the join is one row per order.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_gmv")
    )
    joined = orders.select("order_id", "order_status").join(per_order, "order_id", "left")
    return joined.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_lines").alias("orders_with_lines"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_gmv"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("gmv"),
    ).withColumn("delivered", F.coalesce(F.col("order_status") == F.lit(delivered_status), F.lit(False)))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); rows sharing that key are copies."""
    return lines.dropDuplicates(["order_id", "order_item_id"])


# Required fields and value rules applied at ingest, per raw table.
INGEST_RULES: dict[str, list[tuple[str, str]]] = {
    "order_lines": [
        ("missing_order_id", "order_id IS NULL"),
        ("missing_order_item_id", "order_item_id IS NULL"),
        ("missing_product_id", "product_id IS NULL"),
        ("missing_seller_id", "seller_id IS NULL"),
        ("order_item_id_below_1", "order_item_id < 1"),
        ("negative_price", "price < 0"),
        ("negative_freight_value", "freight_value < 0"),
    ],
    "shop_orders": [
        ("missing_order_id", "order_id IS NULL"),
        ("missing_order_status", "order_status IS NULL"),
        ("missing_order_purchase_timestamp", "order_purchase_timestamp IS NULL"),
    ],
    "products": [
        ("missing_product_id", "product_id IS NULL"),
        ("missing_product_category_name", "product_category_name IS NULL"),
    ],
    "category_names": [
        ("missing_product_category_name", "product_category_name IS NULL"),
        ("missing_product_category_name_english", "product_category_name_english IS NULL"),
    ],
    "order_reviews": [
        ("missing_review_id", "review_id IS NULL"),
        ("missing_order_id", "order_id IS NULL"),
        ("missing_review_score", "review_score IS NULL"),
        ("review_score_out_of_range", "review_score < 1 OR review_score > 5"),
    ],
}


def classify_rows(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``failed_rule``: the first rule the row breaks, NULL when it passes."""
    expr = None
    for name, cond in rules:
        c = F.coalesce(F.expr(cond), F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return df.withColumn("failed_rule", expr if expr is not None else F.lit(None).cast("string"))


def claim_risks(claims: DataFrame, assumptions: DataFrame, gaps: DataFrame, contradictions: DataFrame) -> DataFrame:
    """Every claim with the open gaps behind its assumptions and the open contradictions about its sources.

    References are followed once per distinct list of ids, not per claim, and
    come back as sorted sets.  Claims keep all their rows, those without an id
    included; a list that is NULL or leads nowhere gives an empty set.
    """
    open_gaps = gaps.where("status != 'closed'").select("gap_id")
    behind = assumptions.select("assumption_id", F.col("data_gap").alias("gap_id")).join(open_gaps, "gap_id").distinct()
    disputed = contradictions.where("status != 'resolved'").select(
        F.explode(F.array("source_a", "source_b")).alias("source_id"), "contradiction_id"
    )

    def followed(ids: str, one: str, risks: DataFrame, found: str, name: str) -> DataFrame:
        cited = claims.select(ids).distinct().select(ids, F.explode(id_set(ids)).alias(one))
        return cited.join(risks, one).groupBy(ids).agg(F.sort_array(F.collect_set(found)).alias(name))

    by_gap = followed("assumption_ids", "assumption_id", behind, "gap_id", "open_gaps")
    by_dispute = followed("source_ids", "source_id", disputed, "contradiction_id", "open_contradictions")
    none = F.array().cast("array<string>")
    traced = claims.join(by_gap, "assumption_ids", "left").join(by_dispute, "source_ids", "left")
    sets = [F.coalesce(name, none).alias(name) for name in ("open_gaps", "open_contradictions")]
    return traced.select("claim_id", *sets).withColumn("at_risk", (F.size("open_gaps") > 0) | (F.size("open_contradictions") > 0))
