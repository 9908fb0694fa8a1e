"""Products that are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that meet in one task, at most twice as many.
BLOCK_PRODUCTS = 1000


def basket_products(fact: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each order's distinct products, with the number of ``blocks`` that a large basket is dealt into."""
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return fact.select("order_id", "product_id").distinct().withColumn("blocks", F.ceil(size / block_products).cast("int"))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with how often they do and the lift over independent purchases.

    ``baskets`` comes from ``basket_products`` and is read several times.  All
    pairs count, however rare, and no basket is cut short: a large one is dealt
    into blocks of products, and every two of its blocks meet in a task of
    their own.  ``lift`` is above 1 where the products meet more often than
    their shares of all baskets (those with a single product included) suggest.
    """
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    shared = baskets.select("order_id", "product_id", "blocks", block.alias("own"))
    # Of two blocks the lower one is "low"; a block also meets itself.
    low = shared.select("order_id", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"), F.col("product_id").alias("a"))
    high = shared.select("order_id", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"), F.col("product_id").alias("b"))
    together = (
        low.join(high, ["order_id", "low", "high"])
        .where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    everything = baskets.agg(F.count_distinct("order_id").cast("double").alias("baskets"))
    return (
        together.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(everything))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
