"""Declared schemas of the raw shop export.

Columns are bound by name, never by position; any extra column in a file is
ignored and a missing one fails the read.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("eval_set", StringType()),
    StructField("order_number", IntegerType()),
    StructField("order_dow", IntegerType()),
    StructField("order_hour_of_day", IntegerType()),
    StructField("days_since_prior_order", DoubleType()),
])

ORDER_LINES = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("add_to_cart_order", IntegerType()),
    StructField("reordered", IntegerType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("aisle_id", LongType()),
    StructField("department_id", LongType()),
])

AISLES = StructType([
    StructField("aisle_id", LongType()),
    StructField("aisle", StringType()),
])

DEPARTMENTS = StructType([
    StructField("department_id", LongType()),
    StructField("department", StringType()),
])

REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", LongType()),
    StructField("k", IntegerType()),
    StructField("channel", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("received_at", TimestampType()),
])

# Table name in the export -> declared schema.
TABLES: dict[str, StructType] = {
    "basket_orders": ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "rec_requests": REQUESTS,
}

# The six tables the preprocessing stage reads.
RAW_ORDER_TABLES = ("basket_orders", "order_products_prior", "order_products_train",
                    "products", "aisles", "departments")
