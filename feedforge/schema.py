"""Column layouts of the feed and of the stored layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business fields of a raw transaction record, in feed order. CSV binds by this order.
RAW_FIELDS = (
    "transaction_id",
    "timestamp",
    "customer_id",
    "region",
    "amount",
    "quantity",
    "category",
    "status",
)

# Everything is read as text so that no bad value can fail ingestion; typing happens later.
RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("event_timestamp", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("processed_at", T.TimestampType(), True),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Silver business columns: everything but the key and the audit time.
SILVER_VALUE_COLUMNS = SILVER_COLUMNS[1:-1]

KEY = "transaction_id"
