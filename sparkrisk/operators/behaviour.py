"""What flagged rows have in common, and how long customers stay away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_patterns(rows: DataFrame, attributes: list[str], flag: str, min_percent: int = 5) -> DataFrame:
    """Combinations of attribute values that cover at least ``min_percent`` of the flagged rows.

    A pattern fixes one or more of ``attributes`` to a non-null value and leaves the others open
    (null in the result). Returns the attributes, ``transactions`` and ``frauds`` (rows and
    flagged rows covered), ``fraud_rate`` and ``lift``, the rate over that of all rows. Rows are
    counted once by all attributes; the patterns are sums over these counts.
    """
    counts = rows.groupBy(attributes).agg(F.count("*").alias("__rows"), F.count_if(F.col(flag) == 1).alias("__flagged"))
    totals = rows.agg(F.struct(F.count("*").alias("rows"), F.count_if(F.col(flag) == 1).alias("flagged"))).scalar()
    is_open = {a: f"__open_{i}" for i, a in enumerate(attributes)}
    patterns = counts.cube(*attributes).agg(
        F.sum("__rows").alias("transactions"),
        F.sum("__flagged").alias("frauds"),
        *[F.grouping(a).alias(name) for a, name in is_open.items()],
    )
    for a, name in is_open.items():
        patterns = patterns.where((F.col(name) == 1) | F.col(a).isNotNull())
    fixed = sum((1 - F.col(name) for name in is_open.values()), F.lit(0))
    found = patterns.where((fixed > 0) & (F.col("frauds") > 0)).withColumn("__all", totals)
    rate = F.col("frauds") / F.col("transactions")
    return found.where(100 * F.col("frauds") >= min_percent * F.col("__all.flagged")).select(
        *attributes,
        "transactions",
        "frauds",
        rate.alias("fraud_rate"),
        (rate / (F.col("__all.flagged") / F.col("__all.rows"))).alias("lift"),
    )


def time_to_return(rows: DataFrame, customer: str, time_col: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still away so many days after an active day.

    Each active day starts a gap that ends with the customer's next one. The last gap is
    unfinished and counts as at risk until the latest date of all rows. Returns ``days``,
    ``at_risk``, ``returns`` and ``share_still_away`` for every length at which a gap ended. Rows
    without a customer or time are left out.
    """
    active = rows.select(customer, F.col(time_col).cast("date").alias("day")).dropna().distinct()
    latest = active.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy(customer).orderBy("day"))
    gaps = active.withColumn("next", following).select(
        F.date_diff(F.coalesce("next", latest), "day").cast("long").alias("days"), F.col("next").isNotNull().alias("returned")
    )
    lengths = gaps.where("days > 0").groupBy("days").agg(F.count("*").alias("gaps"), F.count_if("returned").alias("returns"))
    # One row for each number of days, so a single task may order them.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        lengths.withColumn("at_risk", F.sum("gaps").over(longer))
        .where("returns > 0")
        .withColumn("share_still_away", F.product(1 - F.col("returns") / F.col("at_risk")).over(shorter))
        .select("days", "at_risk", "returns", "share_still_away")
    )
