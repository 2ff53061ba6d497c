"""Bursts of activity: runs of a customer's events with short pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = ["session_start", "session_end", "transactions", "total_amount"]


def merge_sessions(parts: DataFrame, key: str, pause_seconds: int) -> DataFrame:
    """Join parts of sessions that overlap or are at most ``pause_seconds`` apart.

    ``parts`` has ``key`` and the columns ``SESSION_COLUMNS``. Merging is associative: parts may
    have been merged before, in any groups and order.
    """
    order = Window.partitionBy(key).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    starts = parts.withColumn("__new", F.coalesce(F.col("session_start") > reached + pause, F.lit(True)).cast("int"))
    return (
        starts.withColumn("__session", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "__session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("__session")
    )


def session_parts(rows: DataFrame, key: str, time_col: str, amount: str, pause_seconds: int) -> DataFrame:
    """Add up the events of each customer and time slot of ``pause_seconds``.

    Events in one slot belong to one session. So a customer has at most one part a slot,
    however many events there are, and adding up starts before rows are exchanged.
    """
    t = F.col(time_col)
    second = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return (
        rows.where(F.col(key).isNotNull() & t.isNotNull())
        .groupBy(key, t.cast("date").alias("__day"), F.floor(second / pause_seconds).alias("__slot"))
        .agg(
            F.min(t).alias("session_start"),
            F.max(t).alias("session_end"),
            F.count("*").alias("transactions"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        )
        .drop("__day", "__slot")
    )
