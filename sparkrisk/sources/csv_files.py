"""CSV folders with a header line: writing tables and reading them back with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header, replacing any earlier run.

    Doubles are written in their shortest round-trip form, so reading back with
    the same schema returns the same values.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_value: str = "",
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a CSV folder (searched recursively) with a header, using a declared schema.

    No type inference: the schema decides every column's type. Doubled quotes
    inside a quoted field stand for one quote; ``null_value`` cells are missing.
    ``mode`` is Spark's: 'FAILFAST' stops at a malformed line, 'DROPMALFORMED'
    skips it, 'PERMISSIVE' keeps it with nulls. A file whose header doesn't name the
    schema's columns in their order is an error, in every mode.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("mode", mode)
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def write_lines_as_files(lines: DataFrame, path: str) -> None:
    """Write (file_name, line_number, line) rows as one text folder per file, lines in order."""
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_number")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(path)
    )
