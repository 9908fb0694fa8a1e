"""The item-level sales fact.

One row per order line of a delivered order whose product has a category in
scope, with the order's purchase time, the category's English name, the
order's mean review and the price band of the sale.  Order lines carry no
quantity, so a row is one unit sold; repeated lines stay repeated.

Plan shape: orders are filtered to the delivered status at the scan and
joined with the per-order review means (both keyed by order id, so they share
one partitioning); lines join that on order id, then products that were
joined with the small, fixed translation table by broadcast.  Reviews are
aggregated per order before the join so it cannot multiply lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.bands import price_band
from shelfwise.functions.calendar import moment
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.sources.tables import SalesTables

LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
FACT_COLUMNS = (*LINE_COLUMNS, "ts", "cat", "review_score", "price_band")


def category_scope(categories: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Translation rows of the categories in scope; ``None`` keeps every category."""
    scoped = categories.select("product_category_name", F.col("product_category_name_english").alias("cat"))
    scoped = scoped.filter(F.col("product_category_name").isNotNull() & F.col("cat").isNotNull())
    if names is not None:
        scoped = scoped.filter(F.col("cat").isin(list(names)))
    return scoped


def product_categories(products: DataFrame, categories: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """product_id -> English category, for products whose category is translated and in scope.

    The translation dimension is a fixed table of a few dozen rows, so it is
    broadcast; products without a category or translation drop out.
    """
    return products.select("product_id", "product_category_name").join(
        F.broadcast(category_scope(categories, names)), "product_category_name"
    ).select("product_id", "cat")


def past_and_present_facts(tables: SalesTables, policy: Policy, split: dt.datetime) -> DataFrame:
    """The sales fact with each sale reviewed as it was known at its side of ``split``.

    Sales before that moment carry the mean of the reviews created before it
    alone; later sales carry the mean of all their reviews.
    """
    score = F.col("review_score")
    means = tables.reviews.groupBy("order_id").agg(
        F.avg(F.when(F.col("review_creation_date") < moment(split), score)).alias("known"), F.avg(score).alias("final")
    )
    sold = delivered_items(tables.lines, tables.orders, tables.products, tables.categories, policy)
    reviewed = F.when(F.col("ts") < moment(split), F.col("known")).otherwise(F.col("final"))
    fact = sold.join(means, "order_id", "left").withColumn("review_score", reviewed)
    return assign_price_band(fact, policy).select(*FACT_COLUMNS)


def fact_as_known(tables: SalesTables, policy: Policy, date: dt.datetime) -> DataFrame:
    """The sales fact of today with what was known of it at ``date``, from one pass over the lines.

    ``was_known`` marks the sales whose order had been delivered before that
    date, and ``known_score`` is the mean of the reviews answered before it.
    """
    score = F.col("review_score")
    answered = F.when(F.col("review_answer_timestamp") < moment(date), score)
    means = tables.reviews.groupBy("order_id").agg(F.avg(score).alias("review_score"), F.avg(answered).alias("known_score"))
    was_known = F.coalesce(F.col("order_delivered_customer_date") < moment(date), F.lit(False))
    orders = delivered_orders(tables.orders, policy.delivered_status, was_known.alias("was_known"))
    fact = (
        tables.lines.select(*LINE_COLUMNS)
        .join(orders.join(means, "order_id", "left"), "order_id")
        .join(product_categories(tables.products, tables.categories, policy.categories), "product_id")
    )
    return assign_price_band(fact, policy).select(*FACT_COLUMNS, "was_known", "known_score")


def order_review_means(reviews: DataFrame) -> DataFrame:
    """Mean review score per order over all its review rows (copies count)."""
    return reviews.groupBy("order_id").agg(
        (F.sum("review_score") / F.count("review_score")).alias("review_score")
    )


def delivered_orders(orders: DataFrame, status: str, *more: Column) -> DataFrame:
    """Orders whose status equals ``status`` exactly, with their purchase time and any ``more`` columns."""
    return orders.filter(F.col("order_status") == F.lit(status)).select(
        "order_id", F.col("order_purchase_timestamp").alias("ts"), *more
    )


def delivered_items(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    category_names: Iterable[str] | None = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines of delivered orders in the category scope, with ts and cat.

    ``category_names`` defaults to the policy's categories; ``None`` keeps every
    translated category.  ``keep`` passes extra line columns through.
    """
    names = policy.categories if category_names == () else category_names
    return (
        lines.select(*LINE_COLUMNS, *keep)
        .join(delivered_orders(orders, policy.delivered_status), "order_id")
        .join(product_categories(products, categories, names), "product_id")
        .select(*LINE_COLUMNS, "ts", "cat", *keep)
    )


def assign_price_band(df: DataFrame, policy: Policy = DEFAULT_POLICY, price: str = "price") -> DataFrame:
    return df.withColumn("price_band", price_band(price, policy))


def build_fact(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    category_names: Iterable[str] | None = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The sales fact: delivered in-scope lines with review mean and price band.

    Unreviewed orders keep their lines with a NULL review_score.
    """
    names = policy.categories if category_names == () else category_names
    reviewed_orders = delivered_orders(orders, policy.delivered_status).join(
        order_review_means(reviews), "order_id", "left"
    )
    fact = (
        lines.select(*LINE_COLUMNS, *keep)
        .join(reviewed_orders, "order_id")
        .join(product_categories(products, categories, names), "product_id")
    )
    return fact.select(
        *LINE_COLUMNS,
        "ts",
        "cat",
        F.col("review_score").cast("double").alias("review_score"),
        price_band("price", policy).alias("price_band"),
        *keep,
    )
