"""Jobs that clean transactions, fit and apply feature state, label customers and
write the tables the classifiers train on.

Jobs that persist write Parquet (or CSV) with mode overwrite under ``out_dir``,
so a rerun replaces its output; ``out_dir`` defaults to a new folder under the
session's shared folder. Results used more than once in a job (the cleaned
table, the customer labels) are written once and read back, which also cuts the
lineage for recovery after executor loss.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrisk.config import run_dir
from sparkrisk.operators import aggregates, cleaning, encoders, features, rfm as rfm_ops
from sparkrisk.schema import TRAINING_TABLE_COLUMNS, TRANSACTION_SCHEMA
from sparkrisk.sources.csv_exports import file_headers, infer_column_types, parse_csv_exports, typed_lines
from sparkrisk.sources.csv_files import read_csv, write_csv, write_lines_as_files
from sparkrisk.sources.tables import read_table, read_transactions

FIT_CUTOFF = "2023-05-01 00:00:00"


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean ``raw`` transactions, and write rejected ones to ``out_dir``/quarantine.

    All checked rows are written once, to ``out_dir``/checked, divided by validity. Returns the
    cleaned table, which reads the valid part.
    """
    checked = _divided(cleaning.clean_transactions(raw), "valid", f"{out_dir}/checked")
    cleaning.quarantined_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return cleaning.valid_rows(checked)


def _divided(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``rows`` in one folder per value of ``column`` and read them back."""
    rows.write.mode("overwrite").partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and clean the raw transactions; quarantine bad rows."""
    return ingest(read_transactions(spark, tables_dir), _out(spark, "ingest_transactions", out_dir))


def load_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse CSV export lines into typed rows; unparseable lines go to a quarantine."""
    out = _out(spark, "load_csv_exports", out_dir)
    parsed = parse_csv_exports(read_table(spark, tables_dir, "csv_exports"))
    parsed = _divided(parsed.withColumn("valid", F.col("reason").isNull()), "valid", f"{out}/checked")
    parsed.where(~F.col("valid")).select("file_name", "line_number", "line", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return parsed.where("valid").drop("line", "reason", "valid")


def _saved_and_reloaded(model, path: str):
    model.write().overwrite().save(path)
    return type(model).load(path)


def read_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the export files from their lines and read them with Spark's CSV reader.

    The declared transaction schema types every column, 'NA' cells are missing,
    and lines that do not fit it (short lines, repeated headers) go to a quarantine.
    """
    out = _out(spark, "read_csv", out_dir)
    write_lines_as_files(read_table(spark, tables_dir, "csv_exports"), f"{out}/files")
    # Malformed lines are marked, and the parsed rows written once, so every later
    # action (a count included) sees the same rows; a column-pruned count over the
    # raw files would not parse lines and could not tell malformed ones apart.
    schema = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    rows = read_csv(spark, f"{out}/files", schema, null_value="NA", mode="PERMISSIVE")
    rows.withColumn("source_file", F.col("_metadata.file_path")).write.mode("overwrite").parquet(
        f"{out}/parsed"
    )
    parsed = spark.read.parquet(f"{out}/parsed")
    parsed.filter(F.col("_corrupt_record").isNotNull()).select(
        "source_file", F.col("_corrupt_record").alias("line")
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    return parsed.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")


def infer_csv_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Infer each column's type from all cells of the export files, and write the typed rows."""
    out = _out(spark, "infer_csv_schema", out_dir)
    lines = read_table(spark, tables_dir, "csv_exports")
    # Uncompressed, so that Spark knows their size and sends them to every task only while they are few.
    plain = {"compression": "none", "parquet.enable.dictionary": "false"}
    file_headers(lines).write.mode("overwrite").options(**plain).parquet(f"{out}/headers")
    headers = spark.read.parquet(f"{out}/headers")
    infer_column_types(lines, headers=headers).write.mode("overwrite").parquet(f"{out}/columns")
    columns = spark.read.parquet(f"{out}/columns")
    types = [(r.column_name, r.data_type) for r in columns.orderBy("position").collect()]  # one per column
    typed_lines(lines, types, headers).write.mode("overwrite").parquet(f"{out}/rows")
    return columns


def one_hot_encode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Indicator columns for provider and channel numbers, vocabulary fitted, saved and reloaded."""
    out = _out(spark, "one_hot_encode", out_dir)
    tx = cleaning.strip_id_prefixes(read_transactions(spark, tables_dir))
    fitted = encoders.IndicatorEncoder(inputCols=["ProviderId", "ChannelId"]).fit(tx)
    model = _saved_and_reloaded(fitted, f"{out}/encoder")
    encoded = model.transform(tx)
    added = [c for c in encoded.columns if c not in tx.columns]
    return encoded.select("TransactionId", *added)


def label_encode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text-rank code of the product number, vocabulary fitted, saved and reloaded."""
    out = _out(spark, "label_encode", out_dir)
    tx = cleaning.strip_id_prefixes(read_transactions(spark, tables_dir))
    fitted = encoders.TextRankEncoder(inputCol="ProductId", outputCol="ProductId_label").fit(tx)
    model = _saved_and_reloaded(fitted, f"{out}/encoder")
    return model.transform(tx).select("TransactionId", "ProductId_label")


def _scaled(spark: SparkSession, tables_dir: str, estimator, job: str, out_dir: str | None) -> DataFrame:
    out = _out(spark, job, out_dir)
    tx = read_transactions(spark, tables_dir)
    model = _saved_and_reloaded(estimator.fit(tx), f"{out}/scaler")
    return model.transform(tx).select("TransactionId", "Amount", "Value")


def standard_scale(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amount and Value standardised with population statistics fitted on the table."""
    return _scaled(
        spark, tables_dir, encoders.MeanStdScaler(inputCols=["Amount", "Value"]), "standard_scale", out_dir
    )


def minmax_scale(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amount and Value mapped so the fitted minimum is 0 and the maximum 1."""
    return _scaled(
        spark, tables_dir, encoders.MinMaxScaler(inputCols=["Amount", "Value"]), "minmax_scale", out_dir
    )


def scale_all_numeric(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All numeric transaction columns standardised, text columns as they are."""
    tx = read_transactions(spark, tables_dir)
    out = _out(spark, "scale_all_numeric", out_dir)
    return _saved_and_reloaded(encoders.MeanStdScaler().fit(tx), f"{out}/scaler").transform(tx)


def fitted_features(cleaned: DataFrame, out_dir: str) -> PipelineModel:
    """The feature pipeline fitted on ``cleaned``, as saved to ``out_dir``/feature_state."""
    features.feature_pipeline().fit(cleaned).write().overwrite().save(f"{out_dir}/feature_state")
    return PipelineModel.load(f"{out_dir}/feature_state")


def feature_table(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Fit the feature pipeline on ``cleaned``, save it and write the feature table."""
    fitted_features(cleaned, out_dir).transform(cleaned).write.mode("overwrite").parquet(f"{out_dir}/features")
    return cleaned.sparkSession.read.parquet(f"{out_dir}/features")


def build_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean transactions and turn them into the 36-field scaled feature table."""
    out = _out(spark, "build_feature_table", out_dir)
    cleaned = ingest(read_transactions(spark, tables_dir), f"{out}/ingest")
    return feature_table(cleaned, out)


def transform_with_saved_features(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, cutoff: str = FIT_CUTOFF
) -> DataFrame:
    """Fit feature state on transactions before ``cutoff``, save, reload, apply to all."""
    out = _out(spark, "transform_with_saved_features", out_dir)
    cleaned = ingest(read_transactions(spark, tables_dir), f"{out}/ingest")
    fit_rows = cleaned.filter(F.col("TransactionStartTime") < F.lit(cutoff).cast("timestamp_ntz"))
    return fitted_features(fit_rows, out).transform(cleaned)


def risk_labels(cleaned: DataFrame, out_dir: str, layout_partitions: int | None = None) -> DataFrame:
    """Customer RFM, clusters and high-risk flags from cleaned rows, written once."""
    spark = cleaned.sparkSession
    labels = rfm_ops.high_risk_label(
        rfm_ops.rfm(cleaned), layout_partitions=layout_partitions, dated_only=True
    )
    labels.write.mode("overwrite").parquet(f"{out_dir}/customer_labels")
    return spark.read.parquet(f"{out_dir}/customer_labels")


def rfm_risk_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proxy high-risk label per customer from clustered recency, frequency and value."""
    out = _out(spark, "rfm_risk_labels", out_dir)
    cleaned = ingest(read_transactions(spark, tables_dir), f"{out}/ingest")
    return risk_labels(cleaned, out)


def training_table(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Feature rows with their customer's label, written to ``out_dir``/training."""
    labelled = features.labelled_features(fitted_features(cleaned, out_dir), cleaned, risk_labels(cleaned, out_dir))
    labelled.select(*TRAINING_TABLE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/training")
    return cleaned.sparkSession.read.parquet(f"{out_dir}/training")


def build_training_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean transactions, build features and labels once, and write the labelled table."""
    out = _out(spark, "build_training_table", out_dir)
    cleaned = ingest(read_transactions(spark, tables_dir), f"{out}/ingest")
    return training_table(cleaned, out)


def point_in_time_aggregates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each cleaned transaction with its customer's amount aggregates as known just before it."""
    cleaned = ingest(read_transactions(spark, tables_dir), _out(spark, "point_in_time_aggregates", out_dir))
    return aggregates.point_in_time_aggregates(
        cleaned.select("TransactionId", "CustomerId", "TransactionStartTime", "Amount")
    )


def write_training_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled training table as CSV with a header and read it back."""
    out = _out(spark, "write_csv", out_dir)
    table = read_table(spark, tables_dir, "training_rows")
    write_csv(table, f"{out}/csv")
    return read_csv(spark, f"{out}/csv", table.schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRAINING_ROWS_SQL = "SELECT * FROM training_rows"

_IDS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "ProviderId", "ProductId", "ChannelId",
]


def _exact_id_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '{c}_[0-9]+') "
        f"THEN TRY_CAST(substr(trim({c}), {len(c) + 2}) AS BIGINT) END"
    )


_EVENT_TIME = """CASE WHEN regexp_full_match(trim(TransactionStartTime),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN TRY_CAST(substr(trim(TransactionStartTime), 1, 10) || ' ' ||
    CASE WHEN length(trim(TransactionStartTime)) >= 19 THEN substr(trim(TransactionStartTime), 12, 8)
         ELSE '00:00:00' END AS TIMESTAMP) END"""

CLEANED_TRANSACTIONS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM transactions),
c AS (SELECT {", ".join(f"{_exact_id_sql(c)} AS {c}" for c in _IDS)},
        {_EVENT_TIME} AS t, d.* EXCLUDE ({", ".join(_IDS)}) FROM d)
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode,
  ProviderId, ProductId, ProductCategory, ChannelId,
  CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
  CASE WHEN Amount IS NULL OR isnan(Amount) THEN NULL ELSE CAST(trunc(abs(Amount)) AS BIGINT) END AS Value,
  t AS TransactionStartTime, PricingStrategy, FraudResult
FROM c WHERE {" AND ".join(f"(d_{c} IS NULL OR {c} IS NOT NULL)" for c in _IDS)}
  AND (d_time IS NULL OR t IS NOT NULL)"""

# The raw id and time text must stay visible to the validity test above.
CLEANED_TRANSACTIONS_SQL = CLEANED_TRANSACTIONS_SQL.replace(
    "d.* EXCLUDE",
    ", ".join(f"d.{c} AS d_{c}" for c in _IDS) + ", d.TransactionStartTime AS d_time, d.* EXCLUDE",
)

_STRIPPED_SQL = """SELECT TransactionId AS raw_key, * FROM (SELECT """ + ", ".join(
    f"CASE WHEN regexp_full_match(trim(replace({c}, '{c}_', '')), '[0-9]+') "
    f"THEN TRY_CAST(trim(replace({c}, '{c}_', '')) AS BIGINT) END AS {c}"
    for c in _IDS
) + " FROM transactions)"

PROVIDER_CHANNEL_INDICATORS_SQL = f"""WITH s AS ({_STRIPPED_SQL})
SELECT TransactionId, {", ".join(
    f"CASE WHEN ProviderId = {p} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ProviderId_{p}" for p in range(1, 7))},
  {", ".join(f"CASE WHEN ChannelId = {c} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ChannelId_{c}" for c in (1, 2, 3, 5))}
FROM s"""

PRODUCT_TEXT_RANK_SQL = f"""WITH s AS ({_STRIPPED_SQL}),
v AS (SELECT p, CAST(row_number() OVER (ORDER BY p) - 1 AS BIGINT) AS code
      FROM (SELECT DISTINCT CAST(ProductId AS VARCHAR) AS p FROM s WHERE ProductId IS NOT NULL))
SELECT s.TransactionId, v.code AS ProductId_label FROM s LEFT JOIN v ON CAST(s.ProductId AS VARCHAR) = v.p"""

_AMOUNTS = """SELECT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
  CAST(Value AS DOUBLE) AS v FROM transactions"""

STANDARDISED_AMOUNTS_SQL = f"""WITH t AS ({_AMOUNTS})
SELECT TransactionId,
  CASE WHEN a IS NULL THEN NULL WHEN stddev_pop(a) OVER () = 0 THEN 0.0
       ELSE (a - avg(a) OVER ()) / stddev_pop(a) OVER () END AS Amount,
  CASE WHEN v IS NULL THEN NULL WHEN stddev_pop(v) OVER () = 0 THEN 0.0
       ELSE (v - avg(v) OVER ()) / stddev_pop(v) OVER () END AS Value
FROM t"""

_STANDARDISED = """CASE WHEN {0} IS NULL OR isnan({0}::DOUBLE) THEN NULL WHEN stddev_pop({0}) FILTER (NOT isnan({0}::DOUBLE)) OVER () = 0 THEN 0.0
       ELSE ({0} - avg({0}) FILTER (NOT isnan({0}::DOUBLE)) OVER ())
         / stddev_pop({0}) FILTER (NOT isnan({0}::DOUBLE)) OVER () END AS {0}"""
STANDARDISED_NUMERIC_COLUMNS_SQL = f"""SELECT * REPLACE (
  {", ".join(_STANDARDISED.format(c) for c in ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"])}
) FROM transactions"""

RANGE_SCALED_AMOUNTS_SQL = f"""WITH t AS ({_AMOUNTS})
SELECT TransactionId,
  CASE WHEN a IS NULL THEN NULL WHEN max(a) OVER () = min(a) OVER () THEN 0.0
       ELSE (a - min(a) OVER ()) / (max(a) OVER () - min(a) OVER ()) END AS Amount,
  CASE WHEN v IS NULL THEN NULL WHEN max(v) OVER () = min(v) OVER () THEN 0.0
       ELSE (v - min(v) OVER ()) / (max(v) OVER () - min(v) OVER ()) END AS Value
FROM t"""


def _feature_table_sql(fit_filter: str) -> str:
    """Feature table of the cleaned rows with state fitted on rows passing ``fit_filter``."""
    cats = ["airtime", "data_bundles", "financial_services", "movies", "other", "ticket",
            "transport", "tv", "utility_bill"]
    scaled = ["Amount", "Value", "total_transaction_amount", "average_transaction_amount",
              "transaction_count", "std_transaction_amount"]

    def z(c: str) -> str:
        return (f"CASE WHEN x.{c} IS NULL THEN NULL WHEN st.s_{c} = 0 THEN 0.0 "
                f"ELSE (x.{c} - st.m_{c}) / st.s_{c} END AS {c}")

    def aggs(src: str) -> str:
        return f"""SELECT CustomerId, coalesce(sum(Amount), 0) AS total_transaction_amount,
  avg(Amount) AS average_transaction_amount, CAST(count(Amount) AS DOUBLE) AS transaction_count,
  coalesce(stddev_samp(Amount), 0) AS std_transaction_amount
  FROM {src} WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""

    def joined(src: str) -> str:
        return f"""SELECT c.*, CAST(c.Value AS DOUBLE) AS dValue, g.total_transaction_amount,
  g.average_transaction_amount, g.transaction_count, g.std_transaction_amount
  FROM {src} c LEFT JOIN ({aggs(src)}) g ON c.CustomerId = g.CustomerId"""

    stats = ", ".join(
        f"avg({'dValue' if c == 'Value' else c}) AS m_{c}, stddev_pop({'dValue' if c == 'Value' else c}) AS s_{c}"
        for c in scaled
    )
    return f"""WITH clean AS ({CLEANED_TRANSACTIONS_SQL}),
fit AS (SELECT * FROM clean WHERE {fit_filter}),
st AS (SELECT {stats} FROM ({joined("fit")})),
vocab AS (SELECT p, CAST(row_number() OVER (ORDER BY p) - 1 AS BIGINT) AS code
          FROM (SELECT DISTINCT CAST(ProductId AS VARCHAR) AS p FROM fit WHERE ProductId IS NOT NULL)),
x AS (SELECT * REPLACE (dValue AS Value) FROM ({joined("clean")}))
SELECT x.TransactionId, x.BatchId, x.AccountId, x.SubscriptionId, x.CustomerId,
  {z("Amount")}, {z("Value")}, x.PricingStrategy, x.FraudResult,
  CAST(hour(x.TransactionStartTime) AS BIGINT) AS transaction_hour,
  CAST(day(x.TransactionStartTime) AS BIGINT) AS transaction_day,
  CAST(month(x.TransactionStartTime) AS BIGINT) AS transaction_month,
  CAST(year(x.TransactionStartTime) AS BIGINT) AS transaction_year,
  {", ".join(z(c) for c in scaled[2:])},
  {", ".join(f"CASE WHEN x.ProviderId = {p} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ProviderId_{p}" for p in range(1, 7))},
  {", ".join(f"CASE WHEN x.ChannelId = {c} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ChannelId_{c}" for c in (1, 2, 3, 5))},
  {", ".join(f"CASE WHEN lower(trim(x.ProductCategory)) = '{c}' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ProductCategory_{c}"
             for c in cats)},
  vocab.code AS ProductId_label
FROM x, st LEFT JOIN vocab ON CAST(x.ProductId AS VARCHAR) = vocab.p"""


SCALED_FEATURE_TABLE_SQL = _feature_table_sql("true")

FROZEN_STATE_FEATURE_TABLE_SQL = _feature_table_sql(f"TransactionStartTime < TIMESTAMP '{FIT_CUTOFF}'")


POINT_IN_TIME_AGGREGATES_SQL = f"""WITH c AS ({CLEANED_TRANSACTIONS_SQL})
SELECT TransactionId, CustomerId, TransactionStartTime, Amount,
  CASE WHEN known THEN coalesce(sum(Amount) OVER past, 0) END AS total_transaction_amount,
  CASE WHEN known THEN avg(Amount) OVER past END AS average_transaction_amount,
  CASE WHEN known THEN count(Amount) OVER past END AS transaction_count,
  CASE WHEN known THEN coalesce(stddev_samp(Amount) OVER past, 0) END AS std_transaction_amount
FROM (SELECT *, CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL AS known FROM c)
WINDOW past AS (PARTITION BY CustomerId, known ORDER BY TransactionStartTime
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
