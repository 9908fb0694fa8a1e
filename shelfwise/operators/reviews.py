"""What customers write about: words that mark poor reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts of all reviews of a category are kept under the empty word.
EVERY_REVIEW = ""


def review_word_counts(reviews: DataFrame, lines: DataFrame, product_categories: DataFrame, poor_below: int = 3) -> DataFrame:
    """Per category and word, in how many reviews it occurs, and in how many poor ones.

    Words are runs of letters of any script, in lower case, of the title and
    the message; a word counts once per review.  A review belongs to every
    category in its order, and repeated reviews count each.  Reviews without a
    word are left out.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower))
    said = reviews.select("order_id", (F.col("review_score") < poor_below).alias("poor"), words.alias("words")).where(F.size("words") > 0)
    of_order = lines.select("order_id", "product_id").join(product_categories, "product_id").select("order_id", "cat").distinct()
    counted = F.explode(F.concat(F.array(F.lit(EVERY_REVIEW)), "words"))
    return said.join(of_order, "order_id").select("cat", "poor", counted.alias("word")).groupBy("cat", "word").agg(
        F.count_if("poor").alias("poor_reviews"), F.count(F.lit(1)).alias("all_reviews")
    )


def complaint_words(counts: DataFrame) -> DataFrame:
    """Words of poor reviews with their lift: above 1, a word is more common in poor reviews than in all.

    ``counts`` comes from ``review_word_counts`` and is read twice.  There is no minimum count.
    """
    every = F.col("word") == EVERY_REVIEW
    # One row per category of the fixed translation table.
    totals = counts.where(every).select("cat", F.col("poor_reviews").alias("poor"), F.col("all_reviews").alias("all"))
    lift = (F.col("poor_reviews") / F.col("poor")) / (F.col("all_reviews") / F.col("all"))
    found = counts.where(~every & (F.col("poor_reviews") > 0)).join(F.broadcast(totals), "cat")
    return found.select("cat", "word", "poor_reviews", "all_reviews", lift.alias("lift"))
