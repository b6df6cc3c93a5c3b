"""Declared schemas of every input table. Inputs are conformed to these once, at load time."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
QTY = DecimalType(14, 3)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw sales export: every business column arrives as text.
RAW_ORDER_LINES = _struct(
    ("order_id", StringType()), ("created_at", StringType()), ("total", StringType()),
    ("status", StringType()), ("channel", StringType()), ("sku", StringType()),
    ("qty", StringType()), ("customer_id", StringType()), ("product_name", StringType()),
    ("synced_at", TimestampType()),
)
ORDER_LINES_REQUIRED = ("created_at", "total", "status", "channel", "sku", "qty", "customer_id")

# Cleaned sales lines, one row per SKU line of an order.
SALES = _struct(
    ("order_id", StringType()), ("created_at", TimestampNTZType()), ("total", MONEY),
    ("status", StringType()), ("channel", StringType()), ("sku", StringType()),
    ("qty", QTY), ("customer_id", StringType()),
)

PRODUCTS = _struct(("sku", StringType()), ("product_name", StringType()), ("cost", MONEY))
PRODUCTS_REQUIRED = ("sku", "cost")

STOCK = _struct(("sku", StringType()), ("product_name", StringType()), ("on_hand", QTY), ("cost", MONEY))
STOCK_REQUIRED = ("sku", "on_hand", "cost")

SHOPS = _struct(
    ("tenant_id", LongType()), ("company_name", StringType()), ("username", StringType()),
    ("token_expires_at", TimestampType()), ("is_active", BooleanType()),
    ("access_commander", BooleanType()), ("access_inventory", BooleanType()),
    ("access_performance", BooleanType()), ("last_login", TimestampType()),
    ("login_count", LongType()),
)

USAGE_LOG = _struct(("log_id", LongType()), ("tenant_id", LongType()), ("action", StringType()),
                    ("ts", TimestampType()))

SHOP_CHANGES = _struct(
    ("change_id", LongType()), ("tenant_id", LongType()), ("is_active", BooleanType()),
    ("access_commander", BooleanType()), ("access_inventory", BooleanType()),
    ("access_performance", BooleanType()),
)

LOGIN_ATTEMPTS = _struct(("tenant_id", LongType()), ("ts", TimestampType()), ("success", BooleanType()))

TOKEN_GRANTS = _struct(("tenant_id", LongType()), ("granted_at", TimestampType()),
                       ("expires_in", IntegerType()))

SHOP_SIGNUPS = _struct(("tenant_id", LongType()), ("company_name", StringType()),
                       ("username", StringType()), ("submitted_at", TimestampType()))

SHOP_REMOVALS = _struct(("tenant_id", LongType()), ("requested_at", TimestampType()))
