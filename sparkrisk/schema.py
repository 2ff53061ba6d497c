"""Declared schemas and fixed vocabularies of the transaction risk workload.

Everything here is part of the data contract between the jobs: the raw
transaction layout, the 36-field scoring record the classifiers consume, and
the category lists that give the record its indicator columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw transaction table, in export order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.LongType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.LongType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.LongType()),
        T.StructField("FraudResult", T.LongType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Text id columns whose values are '<ColumnName>_<digits>'.
ID_COLUMNS = [
    "TransactionId",
    "BatchId",
    "AccountId",
    "SubscriptionId",
    "CustomerId",
    "ProviderId",
    "ProductId",
    "ChannelId",
]

# Cleaned transactions: ids as numbers, the event time parsed.
CLEAN_TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(
            f.name,
            T.LongType()
            if f.name in ID_COLUMNS
            else (T.TimestampNTZType() if f.name == "TransactionStartTime" else f.dataType),
        )
        for f in TRANSACTION_SCHEMA.fields
    ]
)

# Numeric transaction columns, as profiled.
NUMERIC_TRANSACTION_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]

# Categorical text columns (not ids of rows, not the time) used in frequency reports.
CATEGORY_REPORT_COLUMNS = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId"]

# Indicator vocabularies of the scoring record: provider and channel numbers
# and product categories (lower-case, alphabetical).
PROVIDER_CATEGORIES = [1, 2, 3, 4, 5, 6]
CHANNEL_CATEGORIES = [1, 2, 3, 5]
PRODUCT_CATEGORIES = [
    "airtime",
    "data_bundles",
    "financial_services",
    "movies",
    "other",
    "ticket",
    "transport",
    "tv",
    "utility_bill",
]

# The aggregate columns added per customer.
AGGREGATE_COLUMNS = [
    "total_transaction_amount",
    "average_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
]

# Columns standardised in the feature table.
SCALED_FEATURE_COLUMNS = ["Amount", "Value"] + AGGREGATE_COLUMNS

# The 36-field scoring record, in record order, with its types.
RECORD_FIELDS: list[tuple[str, str]] = (
    [
        ("BatchId", "bigint"),
        ("AccountId", "bigint"),
        ("SubscriptionId", "bigint"),
        ("CustomerId", "bigint"),
        ("Amount", "double"),
        ("Value", "double"),
        ("PricingStrategy", "bigint"),
        ("FraudResult", "bigint"),
        ("transaction_hour", "bigint"),
        ("transaction_day", "bigint"),
        ("transaction_month", "bigint"),
        ("transaction_year", "bigint"),
    ]
    + [(c, "double") for c in AGGREGATE_COLUMNS]
    + [(f"ProviderId_{p}", "double") for p in PROVIDER_CATEGORIES]
    + [(f"ChannelId_{c}", "double") for c in CHANNEL_CATEGORIES]
    + [(f"ProductCategory_{c}", "double") for c in PRODUCT_CATEGORIES]
    + [("ProductId_label", "bigint")]
)

RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

LABEL_COLUMN = "is_high_risk"
ROW_KEY = "TransactionId"

# Feature table: row key followed by the record.
FEATURE_TABLE_COLUMNS = [ROW_KEY] + RECORD_COLUMNS
TRAINING_TABLE_COLUMNS = FEATURE_TABLE_COLUMNS + [LABEL_COLUMN]


def spark_type(name: str) -> T.DataType:
    """Spark type for a SQL type name used in the record declarations."""
    return {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}[name]


RECORD_SCHEMA = T.StructType([T.StructField(n, spark_type(t)) for n, t in RECORD_FIELDS])
