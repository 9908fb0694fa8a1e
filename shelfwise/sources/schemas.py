"""Fixed schemas of the raw marketplace tables, dimensions and ledgers.

Columns are selected by name and cast to these types, so files with extra
columns or a different column order read the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("freight_value", T.DecimalType(12, 2)),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_length", T.IntegerType()),
        T.StructField("product_description_length", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.IntegerType()),
    ]
)

CATEGORY_NAMES = T.StructType(
    [
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]
)

ORDER_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ]
)

BAND_MARGINS = T.StructType(
    [
        T.StructField("band_label", T.StringType()),
        T.StructField("price_min_brl", T.DoubleType()),
        T.StructField("price_max_brl", T.DoubleType()),
        T.StructField("assumed_margin_rate", T.DoubleType()),
        T.StructField("basis", T.StringType()),
    ]
)

PRICE_SCENARIOS = T.StructType(
    [T.StructField("scenario_id", T.StringType()), T.StructField("price_band", T.StringType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "base_gmv",
            "margin",
            "price_move",
            "elasticity",
            "delist_share",
            "affected_share",
            "traffic_lift",
            "discount",
        )
    ]
)


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


EVIDENCE_SOURCES = _text("source_id", "title", "publisher", "published_at", "url", "source_tier", "notes")
EVIDENCE_CLAIMS = _text(
    "claim_id", "statement", "claim_type", "source_ids", "assumption_ids", "status", "updated_at"
)
EVIDENCE_ASSUMPTIONS = _text("assumption_id", "name", "base", "sensitivity", "data_gap")
EVIDENCE_GAPS = _text("gap_id", "description", "impact", "owner", "status")
EVIDENCE_CONTRADICTIONS = _text(
    "contradiction_id", "topic", "source_a", "source_b", "resolution", "status"
)

RAW_SALES = {
    "order_lines": ORDER_LINES,
    "shop_orders": SHOP_ORDERS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "order_reviews": ORDER_REVIEWS,
}

LEDGERS = {
    "evidence_sources": EVIDENCE_SOURCES,
    "evidence_claims": EVIDENCE_CLAIMS,
    "evidence_assumptions": EVIDENCE_ASSUMPTIONS,
    "evidence_gaps": EVIDENCE_GAPS,
    "evidence_contradictions": EVIDENCE_CONTRADICTIONS,
}

ALL_TABLES = {
    **RAW_SALES,
    "band_margins": BAND_MARGINS,
    "price_scenarios": PRICE_SCENARIOS,
    **LEDGERS,
}

#: Tables with text that people wrote, line breaks included.
FREE_TEXT = {"order_reviews", "band_margins", *LEDGERS}
