"""Cleaning transactions as they arrive.

Each micro-batch is validated and cleaned exactly as the batch ingestion does.
Redelivered exact copies are dropped whenever they arrive, by comparing each batch
with the rows accepted earlier for the same days. Valid rows are appended to the
cleaned table and invalid rows to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkrisk.operators import cleaning
from sparkrisk.schema import CLEAN_TRANSACTION_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from sparkrisk.streaming.common import file_stream, first_deliveries, read_batches, run_to_end, write_batch


def whole_row() -> Column:
    """Digest of all columns; equal rows, NaN amounts and nulls included, have equal ones."""
    return F.md5(F.to_json(F.struct(*TRANSACTION_COLUMNS)))


def event_day() -> Column:
    """The day named first in the event time's text, null if there is none."""
    day = F.regexp_extract("TransactionStartTime", r"^\s*(\d{4}-\d{2}-\d{2})", 1)
    return F.when(day != "", day)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the cleaning stream from Parquet files at ``source`` into ``out_dir``.

    Writes ``out_dir``/cleaned and ``out_dir``/quarantine, keeps the accepted rows in
    ``out_dir``/accepted and its progress in ``out_dir``/_checkpoint.
    """
    raw = file_stream(spark, source, TRANSACTION_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, out_dir, batch_id, whole_row(), event_day(), whole_rows=True)
        checked = cleaning.check_transactions(fresh)
        write_batch(cleaning.valid_rows(checked), f"{out_dir}/cleaned", batch_id)
        write_batch(cleaning.quarantined_rows(checked), f"{out_dir}/quarantine", batch_id)

    writer = raw.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def cleaned_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/cleaned", CLEAN_TRANSACTION_SCHEMA.simpleString()).select(
        *TRANSACTION_COLUMNS
    )


def ingest_stream(spark: SparkSession, source: str, out_dir: str, **options) -> DataFrame:
    """Run the cleaning stream over everything available and return the cleaned table."""
    run_to_end(start_ingest_stream(spark, source, out_dir, available_now=True, **options))
    return cleaned_table(spark, out_dir)
