"""Invariants: catalogue runs equal per-category runs, GMV is conserved, partitioning does not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import assortment, bands
from shelfwise.operators.facts import build_fact
from shelfwise.plans import catalogue, decisions
from shelfwise.plans.common import sales
from tests.conftest import assert_same_rows


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_catalogue_tables_restricted_to_a_category_equal_its_own_run(spark, sf001, tmp_path):
    cat_sc = catalogue.catalogue_sku_scorecard(spark, sf001, output_dir=str(tmp_path / "a"))
    main_sc = decisions.sku_scorecard(spark, sf001, output_dir=str(tmp_path / "b"))
    cols = main_sc.columns
    assert_same_rows(_rows(cat_sc.filter(F.col("cat") == "housewares").select(*cols)), _rows(main_sc), cols)

    cat_m = catalogue.catalogue_band_matrix(spark, sf001, output_dir=str(tmp_path / "c"))
    pol_m = decisions.price_band_matrix(spark, sf001, output_dir=str(tmp_path / "d"))
    policy_cats = ["housewares", "bed_bath_table", "furniture_decor"]
    assert_same_rows(_rows(cat_m.filter(F.col("cat").isin(policy_cats))), _rows(pol_m), pol_m.columns)

    cat_p = catalogue.catalogue_promo_review(spark, sf001)
    main_p = decisions.promo_review(spark, sf001, output_dir=str(tmp_path / "e"))
    assert_same_rows(_rows(cat_p.filter(F.col("cat") == "housewares").select(*main_p.columns)), _rows(main_p), main_p.columns)


def test_gmv_is_conserved_across_modules(spark, sf001):
    rec = decisions.revenue_reconciliation(spark, sf001).collect()
    assert len(rec) == 4 and all(r.passed and r.diff == 0 for r in rec)
    assert all(r.passed for r in catalogue.catalogue_reconciliation(spark, sf001).collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = sales(spark, sf001)

    def matrix_and_scores(parts):
        fact = build_fact(
            t.lines.repartition(parts), t.orders.repartition(parts), t.products, t.categories, t.reviews.repartition(parts)
        )
        return bands.band_matrix(fact), assortment.sku_scorecard(fact).drop("gmv_exact")

    m1, s1 = matrix_and_scores(1)
    m7, s7 = matrix_and_scores(7)
    assert_same_rows(_rows(m1), _rows(m7), m1.columns, tol=0.0)
    assert_same_rows(_rows(s1), _rows(s7), s1.columns, tol=0.0)
