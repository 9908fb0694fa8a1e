"""Seller views: dependence on top sellers, deliveries, ratings as they were at each sale, and peaks of open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, exact_avg, exact_ratio


def seller_concentration(fact: DataFrame) -> DataFrame:
    """Per category, sellers ranked by GMV with their share and the share of all ranks so far.

    The ranking runs over one row per seller, not over sales.
    """
    gmv = F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("gmv")
    cat = Window.partitionBy("cat")
    ranked = cat.orderBy(F.col("gmv").desc(), "seller_id")
    upto = ranked.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("gmv").over(cat)
    return fact.groupBy("cat", "seller_id").agg(gmv).select(
        "cat",
        "seller_id",
        F.row_number().over(ranked).cast("bigint").alias("rank"),
        "gmv",
        exact_ratio("gmv", total, 2).cast("double").alias("share"),
        exact_ratio(F.sum("gmv").over(upto), total, 2).cast("double").alias("cumulative_share"),
    )


def seller_delivery_review(lines: DataFrame, orders: DataFrame, review_means: DataFrame) -> DataFrame:
    """Per seller, how many delivered orders came late, by how many days, and the reviews of both kinds.

    An order counts once for each seller in it; delivery on the promised day is on time.
    """
    delay = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    delivered = orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL").select(
        "order_id", delay.alias("delay")
    )
    late = F.col("delay") > 0
    return (
        lines.select("order_id", "seller_id")
        .distinct()
        .join(delivered, "order_id")
        .join(review_means, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(late).alias("late_orders"),
            (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
            F.avg(F.when(late, F.col("delay"))).alias("mean_days_late"),
            exact_avg(F.when(~late, F.col("review_score"))).cast("double").alias("review_on_time"),
            exact_avg(F.when(late, F.col("review_score"))).cast("double").alias("review_late"),
        )
    )


def seller_orders(lines: DataFrame) -> DataFrame:
    """Each order once for every seller with a line in it."""
    return lines.select("order_id", "seller_id").distinct()


def purchases_and_reviews(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Everything that happens to a seller's rating, by seller and day: purchases (``score`` NULL) and answered reviews.

    A review counts for each seller with a line in its order, even if the order itself is missing.
    """
    bought = orders.select("order_id", F.col("order_purchase_timestamp").alias("at"), F.lit(None).cast("int").alias("score"))
    answered = reviews.select("order_id", F.col("review_answer_timestamp").alias("at"), F.col("review_score").alias("score"))
    return seller_orders(lines).join(bought.unionByName(answered), "order_id").withColumn("day", F.to_date("at"))


def seller_rating_at_purchase(events: DataFrame) -> DataFrame:
    """The number and mean of the reviews that a seller had at the moment of each purchase.

    ``events`` comes from ``purchases_and_reviews`` and is read twice.  Only
    reviews answered before the purchase count.  A seller's history is summed
    day by day, and events are only put in order within a day, so a seller
    with a tenth of all orders is spread over as many tasks as there are days.
    """
    counted = {"reviews": F.count("score"), "total": F.sum("score")}
    seller = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy("seller_id", "day").agg(*[value.alias(name) for name, value in counted.items()])
    before = daily.select("seller_id", "day", *[F.coalesce(F.sum(c).over(seller), F.lit(0)).alias(f"{c}_before") for c in counted])
    # At one instant purchases come first (NULL scores do), so they see no review answered just then.
    today = Window.partitionBy("seller_id", "day").orderBy("at", "score").rowsBetween(Window.unboundedPreceding, 0)
    known = events.select("*", *[F.coalesce(value.over(today), F.lit(0)).alias(name) for name, value in counted.items()])
    reviews = F.col("reviews") + F.col("reviews_before")
    return known.where("score IS NULL").join(before, ["seller_id", "day"]).select(
        "order_id",
        "seller_id",
        F.col("at").alias("ts"),
        reviews.alias("known_reviews"),
        F.try_divide((F.col("total") + F.col("total_before")).cast("double"), reviews).alias("rating"),
    )


def seller_open_order_peak(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The most orders that each seller had open at once, and the first instant at which it did.

    An order is open from its purchase until it is handed to the carrier.  The
    count moves at these instants only: it is followed within each day, and a
    day passes on what is still open, so no seller's history has to fit one task.
    """
    handed_over = F.col("order_delivered_carrier_date")
    open_orders = orders.where(handed_over > F.col("order_purchase_timestamp")).select(
        "order_id",
        F.inline(
            F.array(
                F.struct(F.col("order_purchase_timestamp").alias("at"), F.lit(1).alias("change")),
                F.struct(handed_over.alias("at"), F.lit(-1).alias("change")),
            )
        ),
    )
    moves = (
        seller_orders(lines)
        .join(open_orders, "order_id")
        .groupBy("seller_id", "at")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
        .withColumn("day", F.to_date("at"))
    )
    today = Window.partitionBy("seller_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    seller = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        moves.withColumn("open", F.sum("change").over(today))
        .groupBy("seller_id", "day")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.max("open").alias("most"),
            F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("at"),
        )
        .withColumn("most", F.col("most") + F.coalesce(F.sum("change").over(seller), F.lit(0)))
    )
    return days.groupBy("seller_id").agg(
        F.sum("opened").alias("orders"),
        F.max("most").alias("peak_open"),
        F.min_by("at", F.struct(-F.col("most"), F.col("at"))).alias("peak_at"),
    )
