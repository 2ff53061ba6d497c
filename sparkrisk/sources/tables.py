"""Reading the workload's Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sparkrisk.schema import TRANSACTION_SCHEMA

CSV_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FEATURE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.LongType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTION_SCHEMA,
    "csv_exports": CSV_EXPORT_SCHEMA,
    "feature_requests": FEATURE_REQUEST_SCHEMA,
    "model_outputs": MODEL_OUTPUT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Tables with a declared layout are read with that schema (no inference), so a
    file whose columns drift in type fails at read time instead of downstream.
    """
    reader = spark.read
    schema = DECLARED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")
