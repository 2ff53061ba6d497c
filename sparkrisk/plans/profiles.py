"""Profiles of the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators import profiling
from sparkrisk.schema import CATEGORY_REPORT_COLUMNS, NUMERIC_TRANSACTION_COLUMNS
from sparkrisk.sources.tables import read_table, read_transactions

AMOUNT_COLUMNS = ["Amount", "Value"]


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_overview(read_transactions(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_count(read_transactions(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_transactions(spark, tables_dir), NUMERIC_TRANSACTION_COLUMNS)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_counts(read_transactions(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(read_transactions(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_counts(read_transactions(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(read_transactions(spark, tables_dir), CATEGORY_REPORT_COLUMNS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(read_transactions(spark, tables_dir), NUMERIC_TRANSACTION_COLUMNS)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(read_transactions(spark, tables_dir), AMOUNT_COLUMNS)


def density_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.density_estimate(read_transactions(spark, tables_dir), AMOUNT_COLUMNS)


def binned_density_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.binned_density_estimate(read_transactions(spark, tables_dir), AMOUNT_COLUMNS)


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.box_summary(read_transactions(spark, tables_dir), AMOUNT_COLUMNS)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.outlier_rows(read_transactions(spark, tables_dir), AMOUNT_COLUMNS)


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quantiles(read_transactions(spark, tables_dir), NUMERIC_TRANSACTION_COLUMNS)


PREVIEW_COLUMNS = ["TransactionId", "CustomerId", "Amount", "is_high_risk"]


def preview(
    spark: SparkSession, tables_dir: str, n: int = 5, columns: list[str] = tuple(PREVIEW_COLUMNS)
) -> DataFrame:
    """The ``n`` training rows with the smallest row key (a top-k, not a scan-and-sort).

    Shows the key, customer, amount and label; pass ``columns`` for others.
    """
    rows = read_table(spark, tables_dir, "training_rows").orderBy("TransactionId").limit(n)
    return rows.select(*columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TRANSACTION_TYPES = [
    ("TransactionId", "string"), ("BatchId", "string"), ("AccountId", "string"),
    ("SubscriptionId", "string"), ("CustomerId", "string"), ("CurrencyCode", "string"),
    ("CountryCode", "bigint"), ("ProviderId", "string"), ("ProductId", "string"),
    ("ProductCategory", "string"), ("ChannelId", "string"), ("Amount", "double"),
    ("Value", "bigint"), ("TransactionStartTime", "string"), ("PricingStrategy", "bigint"),
    ("FraudResult", "bigint"),
]


def _present(c: str, t: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})" if t == "double" else f"{c} IS NOT NULL"


def _clean(c: str, t: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else f"CAST({c} AS DOUBLE)"


def _numeric_long_sql(cols: list[str]) -> str:
    types = dict(_TRANSACTION_TYPES)
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_clean(c, types[c])} AS value FROM transactions" for c in cols
    )


COLUMN_OVERVIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type,
  count(*) FILTER (WHERE {_present(c, t)}) AS non_null, count(*) AS row_count, 16 AS column_count
  FROM transactions"""
    for i, (c, t) in enumerate(_TRANSACTION_TYPES)
)

REPEATED_ROWS_SQL = """SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions))
  AS BIGINT) AS duplicate_rows FROM transactions"""

NUMERIC_SUMMARY_SQL = f"""SELECT column_name, count(value) AS count, avg(value) AS mean,
  stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q25,
  quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_numeric_long_sql(NUMERIC_TRANSACTION_COLUMNS)}) GROUP BY column_name"""

DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) FILTER (WHERE {_present(c, t)})
  AS distinct_values FROM transactions"""
    for c, t in _TRANSACTION_TYPES
)

MISSING_VALUES_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT ({_present(c, t)})) AS missing FROM transactions"
        for c, t in _TRANSACTION_TYPES
    )
    + ") SELECT * FROM m UNION ALL SELECT '(all)', sum(missing) FROM m"
)

CATEGORY_FREQUENCIES_SQL = f"""WITH v AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM transactions WHERE {c} IS NOT NULL"
    for c in CATEGORY_REPORT_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS row_count FROM v GROUP BY 1, 2)
SELECT column_name, value, row_count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS INT) AS rank
FROM c"""

PAIRWISE_PEARSON_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, CASE WHEN isnan(corr(b, a)) THEN NULL ELSE corr(b, a) END AS corr
  FROM (SELECT {_clean(x, dict(_TRANSACTION_TYPES)[x])} AS a, {_clean(y, dict(_TRANSACTION_TYPES)[y])} AS b
        FROM transactions)"""
    for x in NUMERIC_TRANSACTION_COLUMNS
    for y in NUMERIC_TRANSACTION_COLUMNS
)

_AMOUNT_VALUES_SQL = f"SELECT * FROM ({_numeric_long_sql(AMOUNT_COLUMNS)}) WHERE value IS NOT NULL"

EQUAL_WIDTH_BINS_SQL = f"""WITH v AS ({_AMOUNT_VALUES_SQL}),
r AS (SELECT column_name,
        CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY column_name),
w AS (SELECT column_name, lo, (hi - lo) / 30 AS w FROM r),
b AS (SELECT column_name, CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper
      FROM w, range(1, 31) g(bin))
SELECT b.column_name, b.bin, b.lower, b.upper,
  (SELECT count(*) FROM v WHERE v.column_name = b.column_name AND v.value >= b.lower
     AND (v.value < b.upper OR b.bin = 30)) AS row_count
FROM b"""

GAUSSIAN_KERNEL_DENSITY_SQL = f"""WITH v AS ({_AMOUNT_VALUES_SQL}),
s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
        stddev_samp(value) * pow(count(*), -0.2) AS h
      FROM v GROUP BY column_name HAVING count(*) >= 2 AND min(value) < max(value)),
g AS (SELECT column_name, n, lo, hi, h, CAST(i AS INT) AS point, lo + i * (hi - lo) / 199 AS x
      FROM s, range(0, 200) t(i))
SELECT g.column_name, g.point, g.x,
  sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density,
  sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi()))
    * g.n * (g.hi - g.lo) / 30 AS scaled
FROM g JOIN v ON g.column_name = v.column_name
GROUP BY g.column_name, g.point, g.x, g.n, g.h, g.hi, g.lo"""

_FENCES_SQL = f"""q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
      FROM q)"""

BOX_PLOT_STATISTICS_SQL = f"""WITH v AS ({_AMOUNT_VALUES_SQL}), {_FENCES_SQL}
SELECT f.column_name, q1, median, q3, iqr, lower_fence, upper_fence,
  min(value) FILTER (WHERE value >= lower_fence) AS lower_whisker,
  max(value) FILTER (WHERE value <= upper_fence) AS upper_whisker,
  count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
FROM f JOIN v USING (column_name)
GROUP BY f.column_name, q1, median, q3, iqr, lower_fence, upper_fence"""

BOX_PLOT_OUTLIERS_SQL = f"""WITH v AS (
  SELECT * FROM (SELECT 'Amount' AS column_name, TransactionId,
                   CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS value FROM transactions
                 UNION ALL SELECT 'Value', TransactionId, CAST(Value AS DOUBLE) FROM transactions)
  WHERE value IS NOT NULL), {_FENCES_SQL}
SELECT column_name, TransactionId, value FROM v JOIN f USING (column_name)
WHERE value < lower_fence OR value > upper_fence"""

SMALLEST_KEYS_SQL = """SELECT TransactionId, CustomerId, Amount, is_high_risk
FROM training_rows ORDER BY TransactionId LIMIT 5"""
