"""Jobs that inspect, clean and reshape the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators import cleaning
from sparkrisk.sources.tables import read_transactions

CONSTANT_AND_KEY_COLUMNS = ["TransactionId", "CurrencyCode", "CountryCode"]


def select_by_type(spark: SparkSession, tables_dir: str, kind: str = "numeric") -> DataFrame:
    """Numeric (or text) columns of the raw transactions, in table order."""
    return cleaning.select_by_type(read_transactions(spark, tables_dir), kind)


def drop_columns(
    spark: SparkSession, tables_dir: str, names: list[str] = tuple(CONSTANT_AND_KEY_COLUMNS)
) -> DataFrame:
    """Transactions without the row key and the two constant columns."""
    return cleaning.drop_columns(read_transactions(spark, tables_dir), list(names))


def strip_id_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the eight text ids read as bigints (malformed ids null)."""
    return cleaning.strip_id_prefixes(read_transactions(spark, tables_dir))


def check_abs_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether Value equals |Amount| on every transaction."""
    return cleaning.check_abs_value(read_transactions(spark, tables_dir))


def abs_value_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose Value differs from |Amount|."""
    return cleaning.abs_value_mismatches(read_transactions(spark, tables_dir))


def repair_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with Value recomputed as the integer part of |Amount|."""
    return cleaning.repair_value(read_transactions(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction times parsed to wall-clock timestamps."""
    return cleaning.parse_timestamps(read_transactions(spark, tables_dir))


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction id with hour, day, month and year of the transaction time."""
    tx = read_transactions(spark, tables_dir).select("TransactionId", "TransactionStartTime")
    return cleaning.date_features(tx)


# ---------------------------------------------------------------- reference SQL (DuckDB)

EVENT_TIME_SQL = """CASE WHEN regexp_full_match(trim(TransactionStartTime),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN TRY_CAST(substr(trim(TransactionStartTime), 1, 10) || ' ' ||
    CASE WHEN length(trim(TransactionStartTime)) >= 19 THEN substr(trim(TransactionStartTime), 12, 8)
         ELSE '00:00:00' END AS TIMESTAMP) END"""

NUMERIC_COLUMNS_SQL = "SELECT CountryCode, Amount, Value, PricingStrategy, FraudResult FROM transactions"

DROPPED_KEY_AND_CONSTANTS_SQL = """SELECT BatchId, AccountId, SubscriptionId, CustomerId, ProviderId,
  ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy,
  FraudResult FROM transactions"""


def _id_sql(c: str) -> str:
    rest = f"trim(replace({c}, '{c}_', ''))"
    return f"CASE WHEN regexp_full_match({rest}, '[0-9]+') THEN TRY_CAST({rest} AS BIGINT) END AS {c}"


NUMERIC_IDS_SQL = (
    "SELECT "
    + ", ".join(
        _id_sql(c) if c.endswith("Id") and c not in ("CurrencyCode",) else c
        for c in [
            "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
            "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
            "TransactionStartTime", "PricingStrategy", "FraudResult",
        ]
    )
    + " FROM transactions"
)

VALUE_IS_ABS_AMOUNT_SQL = """SELECT coalesce(bool_and(coalesce(NOT isnan(Amount)
  AND CAST(Value AS DOUBLE) = abs(Amount), false)), true) AS all_match FROM transactions"""

VALUE_NOT_ABS_AMOUNT_ROWS_SQL = """SELECT TransactionId, Amount, Value FROM transactions
WHERE NOT coalesce(NOT isnan(Amount) AND CAST(Value AS DOUBLE) = abs(Amount), false)"""

REPAIRED_VALUE_SQL = """SELECT * REPLACE (CASE WHEN Amount IS NULL OR isnan(Amount) THEN NULL
  ELSE CAST(trunc(abs(Amount)) AS BIGINT) END AS Value) FROM transactions"""

PARSED_EVENT_TIMES_SQL = f"""SELECT TransactionId, TransactionStartTime, {EVENT_TIME_SQL} AS event_time
FROM transactions"""

CALENDAR_PARTS_SQL = f"""SELECT TransactionId, CAST(hour(t) AS BIGINT) AS transaction_hour,
  CAST(day(t) AS BIGINT) AS transaction_day, CAST(month(t) AS BIGINT) AS transaction_month,
  CAST(year(t) AS BIGINT) AS transaction_year
FROM (SELECT TransactionId, {EVENT_TIME_SQL} AS t FROM transactions)"""
