"""Bursts of spending per customer, brought up to date as transactions arrive.

Each micro-batch is cleaned like a batch ingestion and merged with the sessions of the
customers in it; these customers' new sessions are added to the table as a whole. A reader
takes each customer's sessions from the last batch that had the customer, so sessions that
late rows have joined disappear. A replayed batch starts from what came before it and
replaces what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkrisk.operators import cleaning
from sparkrisk.operators.sessions import SESSION_COLUMNS, merge_sessions, session_parts
from sparkrisk.schema import TRANSACTION_SCHEMA
from sparkrisk.sources.tables import read_if_present
from sparkrisk.streaming.common import file_stream, first_deliveries, run_to_end, write_batch
from sparkrisk.streaming.ingest import event_day, whole_row

PAUSE_SECONDS = 30 * 60


def start_session_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    pause_seconds: int = PAUSE_SECONDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the session table in ``out_dir``/sessions current from Parquet files at ``source``."""
    raw = file_stream(spark, source, TRANSACTION_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, out_dir, batch_id, whole_row(), event_day(), whole_rows=True)
        rows = cleaning.valid_rows(cleaning.check_transactions(fresh))
        parts = session_parts(rows, "CustomerId", "TransactionStartTime", "Amount", pause_seconds)
        earlier = current_sessions(spark, out_dir, before=batch_id)
        if earlier is not None:
            parts = parts.unionByName(earlier.join(parts.select("CustomerId").distinct(), "CustomerId", "left_semi"))
        write_batch(merge_sessions(parts, "CustomerId", pause_seconds), f"{out_dir}/sessions", batch_id)

    writer = raw.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_sessions(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """All sessions as of the last batch, or of the last one earlier than ``before``; None if there is none."""
    written = read_if_present(spark, f"{out_dir}/sessions")
    if written is None:
        return None
    if before is not None:
        written = written.where(F.col("batch_id") < before)
    latest = written.groupBy("CustomerId").agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, ["CustomerId", "batch_id"], "left_semi").select("CustomerId", *SESSION_COLUMNS)


def session_stream(spark: SparkSession, source: str, out_dir: str, **options) -> DataFrame:
    """Run the stream over everything available and return the session table."""
    run_to_end(start_session_stream(spark, source, out_dir, available_now=True, **options))
    sessions = current_sessions(spark, out_dir)
    if sessions is None:
        schema = "CustomerId bigint, session_start timestamp_ntz, session_end timestamp_ntz, transactions bigint, total_amount double"
        return spark.createDataFrame([], schema)
    return sessions
