"""Jobs that describe customers' behaviour and their connections from cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.operators import behaviour, day_summaries
from sparkrisk.operators.groups import connected_groups
from sparkrisk.plans.features import CLEANED_TRANSACTIONS_SQL, ingest
from sparkrisk.schema import NUMERIC_TRANSACTION_COLUMNS
from sparkrisk.sources.tables import read_transactions

PATTERN_ATTRIBUTES = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy", "transaction_hour", "value_digits"]


def _cleaned(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None) -> tuple[DataFrame, str]:
    out = out_dir or run_dir(spark, job)
    return ingest(read_transactions(spark, tables_dir), f"{out}/ingest"), out


def daily_profile_sketches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Describe every column for each month and for all time, from stored daily summaries."""
    cleaned, out = _cleaned(spark, tables_dir, "daily_profile_sketches", out_dir)
    summaries = day_summaries.summarise_days(cleaned, "TransactionStartTime", NUMERIC_TRANSACTION_COLUMNS)
    summaries.write.mode("overwrite").parquet(f"{out}/summaries")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))
    return day_summaries.describe_periods(spark.read.parquet(f"{out}/summaries"), periods)


def linked_customer_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of customers connected through shared accounts or subscriptions."""
    cleaned, _ = _cleaned(spark, tables_dir, "linked_customer_groups", out_dir)
    known = cleaned.where("CustomerId is not null")
    things = F.inline(
        F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("AccountId", "SubscriptionId")))
    )
    groups = connected_groups(known.select("CustomerId", things).distinct(), "CustomerId")
    grouped = known.select("CustomerId").distinct().join(groups, "CustomerId", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "CustomerId"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_customers"))
    return grouped.join(sizes, "group_id").select("CustomerId", "group_id", "group_customers")


def fraud_patterns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combinations of category, channel, provider, pricing, hour and size that cover many frauds."""
    cleaned, _ = _cleaned(spark, tables_dir, "fraud_patterns", out_dir)
    rows = cleaned.select(
        F.lower(F.regexp_replace("ProductCategory", r"^\s+|\s+$", "")).alias("ProductCategory"),
        "ChannelId",
        "ProviderId",
        "PricingStrategy",
        F.hour("TransactionStartTime").alias("transaction_hour"),
        F.char_length(F.col("Value").cast("string")).alias("value_digits"),
        "FraudResult",
    )
    return behaviour.frequent_patterns(rows, PATTERN_ATTRIBUTES, "FraudResult")


def time_to_next_purchase(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How long customers stay away before they transact again, those not yet back included."""
    cleaned, _ = _cleaned(spark, tables_dir, "time_to_next_purchase", out_dir)
    return behaviour.time_to_return(cleaned, "CustomerId", "TransactionStartTime")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FREQUENT_FRAUD_PATTERNS_SQL = f"""WITH t AS (
  SELECT lower(regexp_replace(ProductCategory, '^\\s+|\\s+$', '', 'g')) AS ProductCategory, ChannelId, ProviderId,
    PricingStrategy, hour(TransactionStartTime) AS transaction_hour, length(CAST(Value AS VARCHAR)) AS value_digits,
    FraudResult
  FROM ({CLEANED_TRANSACTIONS_SQL})),
p AS (SELECT ProductCategory, ChannelId, ProviderId, PricingStrategy, transaction_hour, value_digits,
    count(*) AS n, count(*) FILTER (WHERE FraudResult = 1) AS frauds,
    [grouping(ProductCategory), grouping(ChannelId), grouping(ProviderId), grouping(PricingStrategy),
     grouping(transaction_hour), grouping(value_digits)] AS free
  FROM t GROUP BY CUBE (ProductCategory, ChannelId, ProviderId, PricingStrategy, transaction_hour, value_digits)),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE FraudResult = 1) AS frauds FROM t)
SELECT ProductCategory, ChannelId, ProviderId, PricingStrategy, transaction_hour, value_digits, p.n, p.frauds,
  p.frauds / p.n, (p.frauds / p.n) / (a.frauds / a.n)
FROM p, a WHERE list_sum(free) < 6 AND p.frauds > 0 AND 20 * p.frauds >= a.frauds
  AND (free[1] = 1 OR ProductCategory IS NOT NULL) AND (free[2] = 1 OR ChannelId IS NOT NULL)
  AND (free[3] = 1 OR ProviderId IS NOT NULL) AND (free[4] = 1 OR PricingStrategy IS NOT NULL)
  AND (free[5] = 1 OR transaction_hour IS NOT NULL) AND (free[6] = 1 OR value_digits IS NOT NULL)"""

KAPLAN_MEIER_RETURNS_SQL = f"""WITH d AS (
  SELECT DISTINCT CustomerId, CAST(TransactionStartTime AS DATE) AS day FROM ({CLEANED_TRANSACTIONS_SQL})
  WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL),
g AS (SELECT day, lead(day) OVER (PARTITION BY CustomerId ORDER BY day) AS back, (SELECT max(day) FROM d) AS latest FROM d),
l AS (SELECT coalesce(back, latest) - day AS days, back IS NOT NULL AS returned FROM g),
c AS (SELECT days, count(*) FILTER (WHERE returned) AS returns FROM l WHERE days > 0 GROUP BY days HAVING returns > 0),
r AS (SELECT days, (SELECT count(*) FROM l WHERE l.days >= c.days) AS at_risk, returns FROM c)
SELECT days, at_risk, returns,
  (SELECT product(1 - s.returns / s.at_risk) FROM r s WHERE s.days <= r.days) AS share_still_away FROM r"""

SPENDING_SESSIONS_SQL = f"""WITH t AS (
  SELECT CustomerId, TransactionStartTime AS t, Amount,
    coalesce(date_diff('microsecond', lag(TransactionStartTime) OVER w, TransactionStartTime) > 1800000000, true) AS new
  FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL
  WINDOW w AS (PARTITION BY CustomerId ORDER BY TransactionStartTime)),
s AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY CustomerId ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM t)
SELECT CustomerId, min(t), max(t), count(*), coalesce(sum(Amount), 0) FROM s GROUP BY CustomerId, session"""
