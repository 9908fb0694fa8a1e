"""Builders of small hand-made input tables for operator tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import schemas
from shelfwise.sources.tables import SalesTables

FACT_SCHEMA = (
    "order_id string, order_item_id int, product_id string, seller_id string, price decimal(12,2), "
    "freight_value decimal(12,2), ts timestamp_ntz, cat string, review_score double, price_band string"
)


def ts(y, m, d, hh=12, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss)


def money(x):
    return None if x is None else Decimal(str(x))


def fact_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (order_id, product_id, seller_id, price, freight, ts, cat, review, band)."""
    data = [
        (o, 1, p, s, money(pr), money(fr), t, c, r, b)
        for (o, p, s, pr, fr, t, c, r, b) in rows
    ]
    return spark.createDataFrame(data, FACT_SCHEMA)


def sales_tables(spark: SparkSession, lines, orders, products, categories, reviews) -> SalesTables:
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    return SalesTables(
        lines=frame(lines, schemas.ORDER_LINES),
        orders=frame(orders, schemas.SHOP_ORDERS),
        products=frame(products, schemas.PRODUCTS),
        categories=frame(categories, schemas.CATEGORY_NAMES),
        reviews=frame(reviews, schemas.ORDER_REVIEWS),
    )


def margins(spark: SparkSession) -> DataFrame:
    rows = [
        ("cheap goods", 0.0, 25.0, 0.20, "assumed"),
        ("mass market", 25.0, 50.0, 0.28, "assumed"),
        ("functional", 50.0, 100.0, 0.35, "assumed"),
        ("lifestyle", 100.0, 999999.0, 0.40, "assumed"),
    ]
    return spark.createDataFrame(rows, schemas.BAND_MARGINS)
