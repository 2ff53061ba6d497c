"""Per-customer jobs: amount aggregates, RFM, clustering and the proxy risk label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators import aggregates, rfm as rfm_ops
from sparkrisk.plans.transactions import EVENT_TIME_SQL
from sparkrisk.sources.tables import read_transactions

RFM_SNAPSHOT = "2023-04-01 00:00:00"


def customer_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean, count and sample std of amounts per customer id text."""
    return aggregates.customer_aggregates(read_transactions(spark, tables_dir))


def attach_customer_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its customer's four aggregates."""
    return aggregates.attach_customer_aggregates(read_transactions(spark, tables_dir))


def rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, snapshot = latest event + 1 day."""
    return rfm_ops.rfm(read_transactions(spark, tables_dir))


def rfm_at_snapshot(spark: SparkSession, tables_dir: str, snapshot: str = RFM_SNAPSHOT) -> DataFrame:
    """RFM against a fixed snapshot, later transactions included."""
    return rfm_ops.rfm(read_transactions(spark, tables_dir), snapshot=snapshot)


def rfm_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM with standardised copies of the three values."""
    return rfm_ops.rfm_scaled(rfm(spark, tables_dir))


def rfm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means clusters of customers on standardised RFM."""
    return rfm_ops.rfm_clusters(rfm_scaled(spark, tables_dir)).select("CustomerId", "Cluster")


def high_risk_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers flagged high risk when in the least engaged RFM cluster."""
    return rfm_ops.high_risk_label(rfm(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_AMOUNT_STATS_SQL = """SELECT CustomerId,
  coalesce(sum(a), 0) AS total_transaction_amount, avg(a) AS average_transaction_amount,
  count(a) AS transaction_count, coalesce(stddev_samp(a), 0) AS std_transaction_amount
FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM transactions)
WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""

TRANSACTIONS_WITH_CUSTOMER_STATS_SQL = f"""SELECT t.*, s.total_transaction_amount,
  s.average_transaction_amount, s.transaction_count, s.std_transaction_amount
FROM transactions t LEFT JOIN ({CUSTOMER_AMOUNT_STATS_SQL}) s ON t.CustomerId = s.CustomerId"""


def _rfm_sql(snapshot_sql: str) -> str:
    return f"""WITH e AS (
  SELECT CustomerId, TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
         {EVENT_TIME_SQL} AS t FROM transactions)
SELECT CustomerId,
  CAST(floor((epoch(({snapshot_sql})) - epoch(max(t))) / 86400) AS BIGINT) AS Recency,
  count(TransactionId) AS Frequency, CAST(coalesce(sum(a), 0) AS DOUBLE) AS Monetary
FROM e WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""


CUSTOMER_RFM_SQL = _rfm_sql("SELECT max(t) + INTERVAL 1 DAY FROM e")

CUSTOMER_RFM_AT_SNAPSHOT_SQL = _rfm_sql(f"TIMESTAMP '{RFM_SNAPSHOT}'")

CUSTOMER_RFM_STANDARDISED_SQL = f"""WITH r AS ({CUSTOMER_RFM_SQL})
SELECT CustomerId, Recency, Frequency, Monetary,
  CASE WHEN Recency IS NULL THEN NULL WHEN stddev_pop(Recency) OVER () = 0 THEN 0.0 ELSE
    (Recency - avg(Recency) OVER ()) / stddev_pop(Recency) OVER () END AS Recency_scaled,
  CASE WHEN Frequency IS NULL THEN NULL WHEN stddev_pop(Frequency) OVER () = 0 THEN 0.0 ELSE
    (Frequency - avg(Frequency) OVER ()) / stddev_pop(Frequency) OVER () END AS Frequency_scaled,
  CASE WHEN Monetary IS NULL THEN NULL WHEN stddev_pop(Monetary) OVER () = 0 THEN 0.0 ELSE
    (Monetary - avg(Monetary) OVER ()) / stddev_pop(Monetary) OVER () END AS Monetary_scaled
FROM r"""
