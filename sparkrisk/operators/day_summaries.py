"""Small daily summaries of a table's columns, from which any period can be described.

A summary of one column on one day holds exact counts and extremes, a theta sketch of the
distinct values and, for numbers, a KLL sketch of their distribution. Sketches have a fixed
largest size and can be merged, so a question about a period reads a few rows a day and none
of the table's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranks of quantiles are off by about 0.2 % with this many retained values.
QUANTILE_SIZE = 1600
#: 4,096 retained hashes: exact up to that many distinct values, then off by about 1.6 %.
DISTINCT_LOG_SIZE = 12

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_days(rows: DataFrame, time_col: str, numeric: list[str]) -> DataFrame:
    """One row per event day and column of ``rows``; rows without an event time are left out.

    Returns ``day``, ``column_name``, ``count`` (non-null values), ``distinct`` (sketch), and for
    the ``numeric`` columns ``min``, ``max`` and ``quantiles`` (sketch), else null.
    """
    def summary(name: str) -> Column:
        # Text that starts with a letter, because the sketch would skip an empty one.
        value = F.when(F.col(name).isNotNull(), F.concat(F.lit("="), F.col(name).cast("string")))
        number = F.col(name).cast("double") if name in numeric else F.lit(None).cast("double")
        quantiles = F.kll_sketch_agg_double(number, F.lit(QUANTILE_SIZE)) if name in numeric else F.lit(None).cast("binary")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("count"),
            F.theta_sketch_agg(value, F.lit(DISTINCT_LOG_SIZE)).alias("distinct"),
            F.min(number).alias("min"),
            F.max(number).alias("max"),
            quantiles.alias("quantiles"),
        )

    dated = rows.where(F.col(time_col).isNotNull())
    days = dated.groupBy(F.col(time_col).cast("date").alias("day")).agg(F.array(*map(summary, rows.columns)).alias("columns"))
    return days.select("day", F.inline("columns"))


def describe_periods(summaries: DataFrame, period: Column) -> DataFrame:
    """Describe each column over periods; ``period`` gives the names of the periods that a day is in.

    Several summaries of the same day and column add up, so late rows may be summarised on
    their own. Returns ``period``, ``column_name``, ``count``, ``distinct_values``, ``min``, ``q25``,
    ``q50``, ``q75`` and ``max``; the last five are null without numbers.
    """
    merged = (
        summaries.withColumn("period", F.explode(period))
        .groupBy("period", "column_name")
        .agg(
            F.sum("count").alias("count"),
            F.theta_sketch_estimate(F.theta_union_agg("distinct", F.lit(DISTINCT_LOG_SIZE))).cast("double").alias("distinct_values"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.kll_merge_agg_double("quantiles").alias("quantiles"),
        )
    )
    known = F.col("min").isNotNull()
    quartiles = [F.when(known, F.kll_sketch_get_quantile_double("quantiles", F.lit(p))).alias(q) for q, p in QUARTILES.items()]
    return merged.select("period", "column_name", "count", "distinct_values", "min", *quartiles, "max")
