"""The category decision jobs for the main category.

Each job reads the raw tables from a folder, builds the sales fact and runs
the decision operators.  Jobs that produce a decision table write it
(overwriting, partitioned by ``cat`` where the table has it) into the run's
output folder and return the stored table.

Jobs on the main category take ``fact_dir``, the folder of a fact that
``fact_table_build`` wrote earlier, and then skip the joins that build it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import moment
from shelfwise.functions.numeric import MONEY
from shelfwise.operators import assortment, bands, pricing, promotion, reconcile, reports, whatif
from shelfwise.operators.facts import FACT_COLUMNS, past_and_present_facts
from shelfwise.plans.common import fact_for, output_folder, publish, read_fact, reuse, sales
from shelfwise.policy import DEFAULT_POLICY, Policy, policy_from_file_text
from shelfwise.sources.sinks import fingerprint_files, read_text_file, run_folder, write_table, write_text_file
from shelfwise.sources.tables import read_band_margins, read_price_scenarios

#: A policy file that comes with the library: bedding as the main category, with equal scoring weights.
EXAMPLE_POLICY = (Path(__file__).parents[1] / "policies" / "bed_bath_table.json").as_uri()
DELIST_COLUMNS = (*assortment.SCORECARD_COLUMNS, "reason")
ONBOARDING_COLUMNS = ("seller_id", "skus", "gmv", "avg_review", "band", "action")
RUN_INPUTS = ("order_lines", "shop_orders", "products", "category_names", "order_reviews", "band_margins")
DECISION_TABLES = ("band_matrix", "scorecard", "delist", "onboarding", "pricing", "promotion")
INPUT_TABLES = (
    "order_lines", "shop_orders", "products", "category_names", "order_reviews", "band_margins",
    "price_scenarios", "evidence_sources", "evidence_claims", "evidence_assumptions",
    "evidence_gaps", "evidence_contradictions",
)


# ---------------------------------------------------------------- building blocks


def main_fact_of(policy_fact: DataFrame, policy: Policy) -> DataFrame:
    return policy_fact.filter(F.col("cat") == F.lit(policy.main_category))


def matrix_of(fact: DataFrame, policy: Policy) -> DataFrame:
    return bands.band_matrix(fact, policy)


def scorecard_of(main_fact: DataFrame, policy: Policy) -> DataFrame:
    """Main-category scorecard with ``cat`` and ``gmv_exact`` kept."""
    return assortment.sku_scorecard(main_fact, policy, ("cat",))


def delist_of(scorecard: DataFrame, policy: Policy) -> DataFrame:
    return assortment.delist(scorecard, policy, ("cat",))


def onboarding_of(scorecard: DataFrame, matrix: DataFrame, policy: Policy) -> DataFrame:
    return assortment.onboarding_candidates(scorecard, matrix, policy, ("cat",))


def pricing_of(scorecard: DataFrame, margins: DataFrame, policy: Policy) -> DataFrame:
    return pricing.pricing_scenarios(scorecard, margins, policy)


def baseline_of(scorecard: DataFrame, margins: DataFrame, policy: Policy) -> DataFrame:
    return pricing.margin_baseline(scorecard, margins, policy)


def promo_of(main_fact: DataFrame, margins: DataFrame, policy: Policy) -> DataFrame:
    return promotion.promo_review(main_fact, margins, policy, ("cat",))


def reconciliation_of(
    main_fact: DataFrame,
    matrix: DataFrame,
    scorecard: DataFrame,
    grid: DataFrame,
    promo: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Main-category GMV of matrix, scorecard, pricing baseline and promotion against the fact."""
    main = F.lit(policy.main_category)
    groups = main_fact.sparkSession.range(1).select(main.alias("cat"))
    modules = {
        "band_matrix": ("full_period", matrix.filter(F.col("cat") == main), "gmv"),
        "scorecard": ("full_period", scorecard.withColumn("cat", main), "gmv"),
        "pricing": (
            "full_period",
            grid.dropDuplicates(["price_band"]).withColumn("cat", main),
            "base_gmv",
        ),
        "promotion": ("promotion_window", promo.withColumn("cat", main), "gmv"),
    }
    totals = reconcile.control_totals(main_fact, policy, ("cat",))
    rec = reconcile.reconcile(totals, modules, groups, policy.tolerance, ("cat",))
    return rec.select(*reconcile.RECON_COLUMNS)


def _main_once(spark: SparkSession, folder: str, policy: Policy, fact_dir: str | None) -> DataFrame:
    """The main category's fact for a single pass: read from ``fact_dir``, or built from the raw tables."""
    fact = read_fact(spark, fact_dir, policy) if fact_dir else fact_for(sales(spark, folder), policy)
    return main_fact_of(fact, policy)


def _main(spark: SparkSession, folder: str, policy: Policy, fact_dir: str | None) -> DataFrame:
    """The main category's fact for jobs that read it several times; stored first unless it already is."""
    fact = _main_once(spark, folder, policy, fact_dir)
    return fact if fact_dir else reuse(fact)


def _main_windows(spark: SparkSession, folder: str, policy: Policy, fact_dir: str | None) -> DataFrame:
    """The main category's fact within the promotion windows only, materialised once."""
    return reuse(promotion.review_window_rows(_main_once(spark, folder, policy, fact_dir), policy))


def _metrics(spark: SparkSession, folder: str, policy: Policy, fact_dir: str | None) -> DataFrame:
    """The main category's SKU rows without scores: all that pricing needs, in one pass over the fact."""
    return assortment.sku_metrics(_main_once(spark, folder, policy, fact_dir))


def _scorecard(spark: SparkSession, folder: str, policy: Policy, fact_dir: str | None) -> DataFrame:
    """The main category's scorecard over stored SKU rows, which are far fewer than the fact's."""
    return assortment.score_skus(reuse(_metrics(spark, folder, policy, fact_dir)), policy)


def _invited(scorecard: DataFrame, policy: Policy) -> DataFrame:
    """Sellers to onboard; a scorecard row also holds what the band matrix needs."""
    return onboarding_of(scorecard, bands.band_matrix_from_skus(scorecard, policy), policy)


# ---------------------------------------------------------------- jobs


def fact_table_build(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Item-level sales fact of the policy categories, written partitioned by ``cat``."""
    fact = fact_for(sales(spark, folder), policy).select(*FACT_COLUMNS)
    return publish(fact, output_folder(spark, "fact_table_build", output_dir), "fact", ("cat",), rebalance=True)


def price_band_matrix(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Band matrix of the policy categories, written partitioned by ``cat``."""
    matrix = matrix_of(fact_for(sales(spark, folder), policy), policy)
    return publish(matrix, output_folder(spark, "price_band_matrix", output_dir), "band_matrix", ("cat",))


def sku_scorecard(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """Main-category SKU scorecard."""
    sc = _scorecard(spark, folder, policy, fact_dir).select(*assortment.SCORECARD_COLUMNS)
    return publish(sc, output_folder(spark, "sku_scorecard", output_dir), "scorecard")


def delist_list(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """Main-category delist list with reasons."""
    dl = delist_of(_scorecard(spark, folder, policy, fact_dir), policy).select(*DELIST_COLUMNS)
    return publish(dl, output_folder(spark, "delist_list", output_dir), "delist")


def onboarding_candidates(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """Top sellers to onboard in the main category's undersupplied bands."""
    out = _invited(_scorecard(spark, folder, policy, fact_dir), policy).select(*ONBOARDING_COLUMNS)
    return publish(out, output_folder(spark, "onboarding_candidates", output_dir), "onboarding")


def pricing_scenarios(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """Pricing grid of the main category's bands with the raise verdict."""
    skus = _metrics(spark, folder, policy, fact_dir)
    grid = pricing_of(skus, read_band_margins(spark, folder), policy)
    return publish(grid, output_folder(spark, "pricing_scenarios", output_dir), "pricing")


def pricing_pivot(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """GP change per move and elasticity as columns, one row per band and verdict."""
    skus = _metrics(spark, folder, policy, fact_dir)
    grid = pricing_of(skus, read_band_margins(spark, folder), policy)
    return pricing.pricing_pivot(grid, policy.price_moves, policy.elasticities)


def promo_review(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """Promotion review of the main category per band."""
    promo = promo_of(_main_windows(spark, folder, policy, fact_dir), read_band_margins(spark, folder), policy)
    return publish(promo.select(*promotion.REVIEW_COLUMNS), output_folder(spark, "promo_review", output_dir), "promotion")


def revenue_reconciliation(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """GMV of each decision module against the fact table, per module."""
    fact = _main(spark, folder, policy, fact_dir)
    margins = read_band_margins(spark, folder)
    sc = scorecard_of(fact, policy)
    return reconciliation_of(fact, matrix_of(fact, policy), sc, pricing_of(sc, margins, policy), promo_of(fact, margins, policy), policy)


def category_kpis(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Headline numbers of the main category."""
    fact = _main(spark, folder, policy, fact_dir)
    sc = scorecard_of(fact, policy)
    promo = promo_of(fact, read_band_margins(spark, folder), policy)
    return reports.category_kpis(matrix_of(fact, policy), delist_of(sc, policy), promo)


def top_delist_rows(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    n: int = 10, fact_dir: str | None = None,
) -> DataFrame:
    """The highest-scoring delist rows, for the report."""
    dl = delist_of(_scorecard(spark, folder, policy, fact_dir), policy)
    order = [F.col("score").desc_nulls_last(), *[F.col(c) for c in assortment.SKU_KEY]]
    return reports.top_rows(dl, order, n).select(
        F.col("rank").cast("int"), *assortment.SKU_KEY, "items", "gmv", "avg_review", "score", "reason"
    )


def top_onboarding_rows(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    n: int = 8, fact_dir: str | None = None,
) -> DataFrame:
    """The first onboarding candidates by GMV, for the report."""
    ob = _invited(_scorecard(spark, folder, policy, fact_dir), policy)
    order = [F.col("gmv_exact").desc_nulls_last(), F.col("seller_id")]
    return reports.top_rows(ob, order, n).select(
        F.col("rank").cast("int"), "seller_id", "skus", "gmv", "avg_review", "band"
    )


def band_margin_lookup(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Margin rate per band code."""
    return pricing.band_margin_lookup(read_band_margins(spark, folder), policy)


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 and size of every input table file of the folder, for lineage."""
    return fingerprint_files(spark, folder, names=tuple(f"{n}.parquet" for n in INPUT_TABLES))


def _baseline(spark: SparkSession, folder: str, policy: Policy, fact_dir: str | None) -> DataFrame:
    skus = _metrics(spark, folder, policy, fact_dir)
    return baseline_of(skus, read_band_margins(spark, folder), policy)


def whatif_evaluation(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Evaluate every valid what-if scenario against the main category's band baseline."""
    return whatif.whatif_evaluation(read_price_scenarios(spark, folder), _baseline(spark, folder, policy, fact_dir), policy)


def scenario_rejects(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """Invalid what-if scenarios with the first failed rule, written to a quarantine table."""
    rejects = whatif.scenario_rejects(read_price_scenarios(spark, folder), _baseline(spark, folder, policy, fact_dir))
    return publish(rejects, output_folder(spark, "scenario_rejects", output_dir), "quarantine/price_scenarios")


def scenarios_from_baselines(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """A standard scenario grid on each band baseline, evaluated with the what-if rules."""
    return whatif.scenarios_from_baselines(_baseline(spark, folder, policy, fact_dir), policy)


def sku_whatif(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Price scenarios at SKU grain for every main-category scorecard row."""
    skus = _metrics(spark, folder, policy, fact_dir)
    return pricing.sku_whatif(skus, read_band_margins(spark, folder), policy)


def optimal_price_move(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Per band and elasticity, the GP-maximising move between -20% and +20%."""
    return pricing.optimal_price_move(_baseline(spark, folder, policy, fact_dir))


def breakeven_price_move(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Per band and elasticity, the move at which scenario GP returns to base GP."""
    return pricing.breakeven_price_move(_baseline(spark, folder, policy, fact_dir), policy.elasticities)


def seller_scorecard(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Main-category scores rolled up to sellers."""
    sc = _scorecard(spark, folder, policy, fact_dir)
    return assortment.seller_scorecard(sc, delist_of(sc, policy))


def delist_impact_shares(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Share of scorecard rows and GMV removed by the delist list, per band and overall."""
    sc = _scorecard(spark, folder, policy, fact_dir)
    out = assortment.delist_impact_shares(sc, delist_of(sc, policy))
    return out


def delist_onboarding_overlap(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Onboarding candidates that also have delist rows."""
    sc = _scorecard(spark, folder, policy, fact_dir)
    return assortment.delist_onboarding_overlap(_invited(sc, policy), delist_of(sc, policy))


def delist_rule_backtest(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, split: dt.datetime = dt.datetime(2018, 3, 1)
) -> DataFrame:
    """Delist from the sales and reviews before ``split`` alone, then compare how listed and kept rows sold since."""
    fact = reuse(main_fact_of(past_and_present_facts(sales(spark, folder), policy, split), policy))
    past = F.col("ts") < moment(split)
    scored = assortment.score_skus(reuse(assortment.sku_metrics(fact.where(past))), policy)
    return assortment.delist_backtest(assortment.delist_reasons(scored, policy), fact.where(~past))


def promo_daily_curve(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Daily event-week GMV per band beside the baseline's mean daily GMV."""
    return promotion.promo_daily_curve(_main_windows(spark, folder, policy, fact_dir), policy)


def promo_discount_by_product(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Per-product event price cut and its cost."""
    fact = _main_once(spark, folder, policy, fact_dir)
    return promotion.discount_by_product(fact, policy, ()).drop("discount_exact")


def promo_review_by_seller(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    fact_dir: str | None = None,
) -> DataFrame:
    """Event week against the baseline per seller of the main category."""
    return promotion.promo_review_by_seller(_main_once(spark, folder, policy, fact_dir), policy)


def multiset_comparison(pairs: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    """For each (tbl, format, written, read): row counts and whether both hold the same multiset.

    Rows are encoded as JSON of all their columns (NULLs kept) so tables of
    different schemas compare in one aggregation: count each encoded row
    on both sides and require equal counts.
    """
    parts = []
    for tbl, fmt, written, read in pairs:
        cols = [F.col(c) for c in written.columns]
        for side, df in ((1, written), (-1, read)):
            parts.append(
                df.select(
                    F.lit(tbl).alias("tbl"),
                    F.lit(fmt).alias("format"),
                    F.lit(side).alias("side"),
                    F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"),
                )
            )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_row = union.groupBy("tbl", "format", "row").agg(
        F.count(F.when(F.col("side") == 1, 1)).alias("_w"), F.count(F.when(F.col("side") == -1, 1)).alias("_r")
    )
    return per_row.groupBy("tbl", "format").agg(
        F.sum("_w").cast("bigint").alias("rows_written"),
        F.sum("_r").cast("bigint").alias("rows_read"),
        F.bool_and(F.col("_w") == F.col("_r")).alias("identical"),
    )


def decision_tables_roundtrip(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Write the six decision tables as CSV and as Parquet, read them back and compare.

    A table round-trips when the stored rows equal the written rows as a
    multiset, NULLs and +Infinity included.  The tables are stored first, so the
    twelve writes and the comparison read the same rows; the writes run
    concurrently and the comparison is one aggregation.
    """
    out = output_folder(spark, "decision_tables_roundtrip", output_dir)
    fact = reuse(fact_for(sales(spark, folder), policy))
    main = main_fact_of(fact, policy)
    margins = read_band_margins(spark, folder)
    matrix = matrix_of(fact, policy)
    sc = reuse(scorecard_of(main, policy))
    tables = {
        "price_band_matrix": (matrix, ("cat",)),
        "sku_scorecard": (sc.select(*assortment.SCORECARD_COLUMNS), ()),
        "delist_list": (delist_of(sc, policy).select(*DELIST_COLUMNS), ()),
        "onboarding_candidates": (onboarding_of(sc, matrix_of(main, policy), policy).select(*ONBOARDING_COLUMNS), ()),
        "pricing_scenarios": (pricing_of(sc, margins, policy), ()),
        "promo_review": (promo_of(main, margins, policy).select(*promotion.REVIEW_COLUMNS), ()),
    }
    written = publish_all({name: (df,) for name, (df, _) in tables.items()}, run_folder(spark, "decision-tables"))
    jobs = {
        f"{fmt}/{name}": (written[name], parts, fmt)
        for name, (_, parts) in tables.items()
        for fmt in ("csv", "parquet")
    }
    stored = publish_all(jobs, out)
    pairs = [(key.split("/", 1)[1], key.split("/", 1)[0], jobs[key][0], stored[key]) for key in jobs]
    return multiset_comparison(pairs)


# ---------------------------------------------------------------- the decision run


def _manifest(
    spark: SparkSession,
    folder: str,
    out: str,
    policy: Policy,
    metrics: list,
    recon: list,
    policy_file: dict | None = None,
) -> None:
    """Write the run manifest as one JSON document with the hash of every input file; their sizes lie beside it."""
    fps = fingerprint_files(spark, folder, names=tuple(f"{n}.parquet" for n in RUN_INPUTS))
    write_table(fps, f"{out}/manifest/input_fingerprints", "json")
    hashes = spark.read.schema(fps.schema).json(f"{out}/manifest/input_fingerprints").collect()
    doc = {
        "policy_version": policy.version,
        "policy_sha256": policy.fingerprint,
        "policy_file": policy_file,
        "main_category": policy.main_category,
        "comparison_categories": list(policy.comparison_categories),
        "generated_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "metrics": {r["metric"]: int(r["value"]) for r in metrics},
        "reconciliation": [r.asDict() for r in recon],
        "input_sha256": {r["path"]: r["sha256"] for r in hashes},
    }
    write_text_file(spark, f"{out}/manifest/run.json", json.dumps(doc, sort_keys=True, indent=2))


def run_manifest(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Run statistics as metric rows; also writes the JSON manifest with fingerprints and reconciliation.

    The fact and the scorecard are stored once, as every figure derives from them.
    """
    out = output_folder(spark, "run_manifest", output_dir)
    fact = reuse(fact_for(sales(spark, folder), policy))
    main = main_fact_of(fact, policy)
    margins = read_band_margins(spark, folder)
    matrix = matrix_of(fact, policy)
    sc = reuse(scorecard_of(main, policy))
    grid = pricing_of(sc, margins, policy)
    promo = promo_of(main, margins, policy)
    tables = {
        "band_matrix": matrix,
        "scorecard": sc,
        "delist": delist_of(sc, policy),
        "onboarding": onboarding_of(sc, matrix_of(main, policy), policy),
        "pricing": grid,
        "promotion": promo,
    }
    # Reviews join per order as a left join, so the fact's orders are the in-scope orders.
    metrics = reconcile.run_statistics(fact, fact, tables).collect()
    recon = reconciliation_of(main, matrix, sc, grid, promo, policy).collect()
    _manifest(spark, folder, out, policy, metrics, recon)
    return spark.createDataFrame([(r["metric"], int(r["value"])) for r in metrics], "metric string, value bigint")


def publish_all(tables: dict, out: str, workers: int = 6) -> dict:
    """Write independent tables concurrently (one Spark job each) and return the stored tables.

    ``tables`` maps a name (the sub-folder) to (DataFrame, partition columns[, format]).

    The writes share nothing, so submitting them from a few driver threads
    overlaps their scheduling and commit overhead; Spark runs the jobs side
    by side on the free cores.
    """
    with ThreadPoolExecutor(max_workers=min(workers, len(tables))) as pool:
        futures = {name: pool.submit(publish, spec[0], out, name, *spec[1:]) for name, spec in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def category_decision_run(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None
) -> DataFrame:
    """The whole decision run: build, reconcile, then write the six decision tables and the manifest.

    The fact is stored once, as every module reads it, and so are the modules'
    tables: the gate and the final writes share one computation.
    Reconciliation runs before any output is written; a failure raises
    ``ReconciliationError`` and leaves the output folder empty.  Returns one row
    per decision table written with its row count.
    """
    out = output_folder(spark, "category_decision_run", output_dir)
    _, counts = _decide(spark, folder, policy, out)
    return spark.createDataFrame([(name, counts[f"{name}_rows"]) for name in DECISION_TABLES], "tbl string, rows bigint")


def _decide(
    spark: SparkSession, folder: str, policy: Policy, out: str, policy_file: dict | None = None
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Build, reconcile and write the decision tables and the manifest; returns the stored tables and the run's counts."""
    fact = reuse(fact_for(sales(spark, folder), policy))
    main = main_fact_of(fact, policy)
    margins = read_band_margins(spark, folder)
    modules = {
        "scorecard": (scorecard_of(main, policy),),
        "band_matrix": (matrix_of(fact, policy),),
        "promotion": (promo_of(main, margins, policy),),
    }
    ready = publish_all(modules, run_folder(spark, "decision-modules"))
    sc, matrix, promo = (ready[name] for name in modules)
    grid = pricing_of(sc, margins, policy)
    recon = reconcile.require_passed(reconciliation_of(main, matrix, sc, grid, promo, policy))
    tables = {
        "band_matrix": (matrix, ("cat",)),
        "scorecard": (sc.select(*assortment.SCORECARD_COLUMNS), ()),
        "delist": (delist_of(sc, policy).select(*DELIST_COLUMNS), ()),
        "onboarding": (onboarding_of(sc, matrix, policy).select(*ONBOARDING_COLUMNS), ()),
        "pricing": (grid, ()),
        "promotion": (promo.select(*promotion.REVIEW_COLUMNS), ()),
    }
    stored = publish_all(tables, out)
    # Reviews join per order as a left join, so the fact's orders are the in-scope orders.
    metrics = reconcile.run_statistics(fact, fact, stored).collect()
    _manifest(spark, folder, out, policy, metrics, recon, policy_file)
    return stored, {r["metric"]: int(r["value"]) for r in metrics}


def policy_decision_run(
    spark: SparkSession, folder: str, policy_file: str = EXAMPLE_POLICY, output_dir: str | None = None
) -> DataFrame:
    """The whole decision run under the policy of a JSON file, with the GMV that each table accounts for.

    The file is read and checked before anything else: an invalid policy, like
    a failed reconciliation, raises and leaves nothing written.  The manifest
    names the file with its size and SHA-256.
    """
    text = read_text_file(spark, policy_file)
    policy, raw = policy_from_file_text(text), text.encode()
    lineage = {"path": policy_file, "sha256": hashlib.sha256(raw).hexdigest(), "bytes": len(raw)}
    stored, counts = _decide(spark, folder, policy, output_folder(spark, "policy_decision_run", output_dir), lineage)
    # The pricing table repeats a band's GMV for every scenario.
    bands_once = stored["pricing"].select("price_band", F.col("base_gmv").alias("gmv")).distinct()
    totals = [
        (bands_once if name == "pricing" else stored[name]).agg(
            F.lit(name).alias("tbl"), F.coalesce(F.sum(F.col("gmv").cast(MONEY)), F.lit(0)).cast("double").alias("gmv")
        )
        for name in DECISION_TABLES
    ]
    rows = spark.createDataFrame([(name, counts[f"{name}_rows"]) for name in DECISION_TABLES], "tbl string, rows bigint")
    return rows.join(F.broadcast(reduce(DataFrame.unionByName, totals)), "tbl").select("tbl", "rows", "gmv")


def band_action_plan(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None, fact_dir: str | None = None,
) -> DataFrame:
    """One decision sheet per band of the main category: what all modules found, and the price action that follows."""
    fact, margins = _main(spark, folder, policy, fact_dir), read_band_margins(spark, folder)
    sc, matrix = reuse(scorecard_of(fact, policy)), matrix_of(fact, policy)
    sheet = reports.band_action_plan(
        matrix, pricing_of(sc, margins, policy), delist_of(sc, policy),
        onboarding_of(sc, matrix, policy), promo_of(fact, margins, policy), policy,
    )
    return publish(sheet, output_folder(spark, "band_action_plan", output_dir), "band_action_plan")
