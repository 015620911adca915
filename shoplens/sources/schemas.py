"""Declared schemas of the shop tables.

Every read goes through these schemas, so a file with a drifted type fails
loudly at scan time instead of silently changing results.  Keys are 64-bit,
money is DECIMAL(10,2) per row and DECIMAL(18,2) for sums, dates carry no time.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("stock", T.IntegerType()),
        T.StructField("brand", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("total_amount", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)

LOOKUP_RESPONSES = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("rfm_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", MONEY_SUM),
        T.StructField("r_score", T.ByteType()),
        T.StructField("f_score", T.ByteType()),
        T.StructField("m_score", T.ByteType()),
        T.StructField("rfm_score", T.ByteType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Table name -> (schema, key column).  Rows sharing the key are re-delivered
# copies in the extracts, so the key is also what de-duplication uses.
TABLES: dict[str, tuple[T.StructType, str]] = {
    "shop_customers": (CUSTOMERS, "customer_id"),
    "product_categories": (CATEGORIES, "category_id"),
    "shop_products": (PRODUCTS, "product_id"),
    "shop_orders": (ORDERS, "order_id"),
    "order_lines": (ORDER_LINES, "line_id"),
    "lookup_responses": (LOOKUP_RESPONSES, "term"),
    "rfm_snapshots": (SCORES, "rfm_id"),
}
