"""Catalogue jobs: the decision rules applied to every translated category at once.

Every statistic that the main-category jobs take over the category (shares,
min/max, medians, the delist cutoff, the discount cost, ROI) is taken per
``cat`` here, so one run equals running each category on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import assortment, bands, baskets, delisting, promotion, reconcile, reviews, sellers, trends
from shelfwise.operators.facts import order_review_means, product_categories
from shelfwise.plans.common import catalogue_fact, output_folder, policy_fact, publish, reuse, sales
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.sources.tables import read_band_margins

CATALOGUE_SCORECARD_COLUMNS = ("cat", *assortment.SCORECARD_COLUMNS)
CATALOGUE_DELIST_COLUMNS = ("cat", *assortment.SKU_KEY, "items", "gmv", "avg_review", "score", "reason")
CATALOGUE_PROMO_COLUMNS = ("cat", *promotion.REVIEW_COLUMNS)


def skus_and_totals(fact: DataFrame, policy: Policy) -> tuple[DataFrame, DataFrame]:
    """SKU rows of all categories in ``fact``, and each category's own GMV totals, from one pass over the sales."""
    rows = reuse(assortment.sku_metrics_with_totals(fact, policy))
    none = F.lit(0).cast("decimal(32,2)")
    totals = rows.where("is_total").select(
        "cat", F.coalesce("gmv_exact", none).alias("full_period"), F.coalesce("event_gmv", none).alias("promotion_window")
    )
    return rows.where("NOT is_total").drop("event_gmv", "is_total"), totals


def require_same_gmv(totals: DataFrame, name: str, table: DataFrame, policy: Policy) -> None:
    """Raise before anything is written if ``table`` and the sales disagree on a category's GMV."""
    module = {name: ("full_period", table, "gmv")}
    checked = reconcile.reconcile(totals, module, totals.select("cat"), policy.tolerance, ("cat",))
    reconcile.require_passed(checked.where("not passed"))


def catalogue_band_matrix(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Band matrix of every translated category, written partitioned by ``cat`` once its GMV agrees with the fact."""
    skus, totals = skus_and_totals(catalogue_fact(spark, folder, policy), policy)
    matrix = bands.band_matrix_from_skus(skus, policy)
    require_same_gmv(totals, "band_matrix", matrix, policy)
    return publish(matrix, output_folder(spark, "catalogue_band_matrix", output_dir), "band_matrix", ("cat",))


def catalogue_scorecard_of(fact: DataFrame, policy: Policy) -> DataFrame:
    return assortment.sku_scorecard(fact, policy, ("cat",))


def catalogue_sku_scorecard(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Scorecard of every translated category, each normalised on its own.

    Written partitioned by ``cat`` once its GMV agrees with the fact.
    """
    skus, totals = skus_and_totals(catalogue_fact(spark, folder, policy), policy)
    sc = assortment.score_skus(skus, policy).select(*CATALOGUE_SCORECARD_COLUMNS)
    require_same_gmv(totals, "scorecard", sc, policy)
    return publish(sc, output_folder(spark, "catalogue_sku_scorecard", output_dir), "scorecard", ("cat",), rebalance=True)


def catalogue_delist_list(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Delist rows of every category with the cutoff taken per category."""
    sc = assortment.score_skus(reuse(assortment.sku_metrics(catalogue_fact(spark, folder, policy))), policy)
    return assortment.delist(sc, policy, ("cat",)).select(*CATALOGUE_DELIST_COLUMNS)


def delist_replacements(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For every row to delist, which kept offer of its category and band is closest in price?"""
    sc = assortment.score_skus(reuse(assortment.sku_metrics(catalogue_fact(spark, folder, policy))), policy)
    return delisting.delist_replacements(reuse(assortment.delist_reasons(sc, policy)))


def delist_weight_sensitivity(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Under how many of all reasonable scoring weights is each row of the catalogue listed?"""
    skus = reuse(assortment.sku_metrics(catalogue_fact(spark, folder, policy)))
    return delisting.delist_weight_sensitivity(skus, policy)


def catalogue_promo_of(fact: DataFrame, margins: DataFrame, policy: Policy) -> DataFrame:
    return promotion.promo_review(fact, margins, policy, ("cat",))


def catalogue_promo_review(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Promotion review per category and band, with each category's ROI."""
    fact = reuse(promotion.review_window_rows(catalogue_fact(spark, folder, policy), policy))
    out = catalogue_promo_of(fact, read_band_margins(spark, folder), policy)
    return out.select(*CATALOGUE_PROMO_COLUMNS)


def catalogue_reconciliation_of(fact: DataFrame, margins: DataFrame, policy: Policy) -> DataFrame:
    modules = {
        "band_matrix": ("full_period", bands.band_matrix(fact, policy), "gmv"),
        "scorecard": ("full_period", catalogue_scorecard_of(fact, policy), "gmv"),
        "promotion": ("promotion_window", catalogue_promo_of(fact, margins, policy), "gmv"),
    }
    totals = reconcile.control_totals(fact, policy, ("cat",))
    out = reconcile.reconcile(totals, modules, totals.select("cat"), policy.tolerance, ("cat",))
    return out.select("cat", "module", "truth", "value", "diff", "passed")


def catalogue_reconciliation(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per category: GMV of band matrix, scorecard and promotion review against the fact totals."""
    fact = reuse(catalogue_fact(spark, folder, policy))
    return catalogue_reconciliation_of(fact, read_band_margins(spark, folder), policy)


def seller_onboarding_all_bands(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top well-reviewed sellers per category in its undersupplied bands."""
    skus = reuse(assortment.sku_metrics(catalogue_fact(spark, folder, policy)))
    matrix = bands.band_matrix_from_skus(skus, policy)
    out = assortment.onboarding_candidates(assortment.score_skus(skus, policy), matrix, policy, ("cat",))
    return out.select("cat", F.col("rank").cast("int"), "seller_id", "skus", "gmv", "avg_review", "band")


def seller_band_summary(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per category, seller and band: products, units, GMV and mean review."""
    return trends.seller_band_summary(catalogue_fact(spark, folder, policy))


def multi_band_products(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Products of the policy categories sold in more than one band."""
    return trends.multi_band_products(policy_fact(spark, folder, policy), policy)


def monthly_band_gmv(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly items, GMV and orders per category and band."""
    return trends.monthly_band_gmv(catalogue_fact(spark, folder, policy))


def weekly_category_gmv_change(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Weekly GMV per category with week-over-week change and trailing 4-week mean."""
    return trends.weekly_category_gmv_change(catalogue_fact(spark, folder, policy))


def band_gmv_rollup(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """GMV and items by band with category subtotals and a grand total."""
    return trends.band_gmv_rollup(catalogue_fact(spark, folder, policy))


def band_verdict_history(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Band supply verdicts per calendar quarter of the policy categories."""
    out = trends.band_verdict_history(policy_fact(spark, folder, policy), policy)
    return out


def event_year_over_year(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The event week against the same weekday-aligned week a year earlier, per category and band."""
    this_week = policy.event_window
    last_week = tuple(d - dt.timedelta(days=364) for d in this_week)
    return promotion.event_year_over_year(catalogue_fact(spark, folder, policy), this_week, last_week)


def product_daily_price_changes(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Days on which a main-category product's mean price changed."""
    fact = policy_fact(spark, folder, policy).filter(F.col("cat") == policy.main_category)
    return trends.product_daily_price_changes(fact)


def review_score_distribution(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Items per rounded review score per policy category and band."""
    return trends.review_score_distribution(policy_fact(spark, folder, policy))


def quantile_price_bands(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quartile price bands per category."""
    return trends.quantile_price_bands(reuse(trends.product_price_counts(catalogue_fact(spark, folder, policy))))


def log_price_bands(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Logarithmic price bands per category."""
    return trends.log_price_bands(catalogue_fact(spark, folder, policy))


def seller_concentration(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How much of each category's GMV its top sellers hold."""
    return sellers.seller_concentration(catalogue_fact(spark, folder, policy))


def seller_delivery_review(spark: SparkSession, folder: str) -> DataFrame:
    """How often each seller's deliveries miss the promised date, and what that does to reviews."""
    tables = sales(spark, folder)
    return sellers.seller_delivery_review(tables.lines, tables.orders, order_review_means(tables.reviews))


def products_bought_together(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which products share baskets more often than chance?"""
    return baskets.products_bought_together(reuse(baskets.basket_products(catalogue_fact(spark, folder, policy))))


def seller_rating_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The rating that each seller had at the moment of every sale."""
    tables = sales(spark, folder)
    events = sellers.purchases_and_reviews(tables.lines, tables.orders, tables.reviews)
    return sellers.seller_rating_at_purchase(reuse(events))


def seller_open_order_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most orders that each seller ever had open at once, and when."""
    tables = sales(spark, folder)
    return sellers.seller_open_order_peak(tables.lines, tables.orders)


def review_complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """Which words mark the poor reviews of each category?"""
    tables = sales(spark, folder)
    categories = product_categories(tables.products, tables.categories, None)
    return reviews.complaint_words(reuse(reviews.review_word_counts(tables.reviews, tables.lines, categories)))
