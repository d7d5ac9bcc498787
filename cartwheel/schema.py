"""Fixed schemas of the raw (bronze) and clean (silver) event tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine raw event fields, in their file and message order.
RAW_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

PRICE_TYPE = T.DecimalType(18, 2)
MONEY_TYPE = T.DecimalType(28, 2)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("main_category", T.StringType(), True),
        T.StructField("sub_category", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", PRICE_TYPE, True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# One clean row per value of these columns; NULLs compare equal.
DEDUP_KEYS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# The event types that carry meaning; matched exactly, case-sensitive.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
