"""Scores turned into probabilities that match observed shares (isotonic regression)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrisk.config import materialize


def pool_violators(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Pool neighbours until the share of positives never falls; returns where each one's pool starts.

    Shares are compared as whole numbers, so equal ones are never taken for a fall or a rise.
    """
    pools: list[list[int]] = []
    for i, (n, k) in enumerate(zip(rows.tolist(), positives.tolist(), strict=True)):
        pools.append([i, n, k])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, n, k = pools.pop()
            pools[-1][1] += n
            pools[-1][2] += k
    starts = np.array([p[0] for p in pools], np.int64)
    return np.repeat(starts, np.diff(np.r_[starts, len(rows)]))


def calibrate(df: DataFrame, group: str = "model", score: str = "probability", label: str = "label") -> DataFrame:
    """The never-falling function of ``score`` closest to the labels, for each ``group`` (not null).

    Returns ``group``, ``score``, ``rows``, ``high_risk_rows`` (label 1) and
    ``calibrated_probability``, one row per distinct score; null and NaN scores are left out.
    Scores are pooled within ranges first, and the pools of all ranges afterwards, which
    gives the same result as pooling them all at once. The second step gets a group's pools
    only: for n noisy scores, about the cube root of n a range.
    """
    counts = (
        df.where(F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(group, score)
        .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("high_risk_rows"))
    )
    kind = counts.schema[group].dataType.simpleString()

    def within_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(group, sort=False):
                starts = pool_violators(part["rows"].to_numpy(), part["high_risk_rows"].to_numpy())
                yield part.assign(pool=part[score].to_numpy()[starts])

    def across_ranges(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool")
        starts = pool_violators(pools["rows"].to_numpy(), pools["high_risk_rows"].to_numpy())
        totals = pools.groupby(starts)[["rows", "high_risk_rows"]].transform("sum")
        return pools[[group, "pool"]].assign(calibrated_probability=totals["high_risk_rows"] / totals["rows"])

    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = counts.repartitionByRange(ranges, group, score).sortWithinPartitions(group, score)
    pooled = materialize(
        ordered.mapInPandas(within_ranges, f"{group} {kind}, {score} double, rows long, high_risk_rows long, pool double")
    )
    pools = pooled.groupBy(group, "pool").agg(F.sum("rows").alias("rows"), F.sum("high_risk_rows").alias("high_risk_rows"))
    values = pools.groupBy(group).applyInPandas(across_ranges, f"{group} {kind}, pool double, calibrated_probability double")
    return pooled.join(values, [group, "pool"]).select(group, score, "rows", "high_risk_rows", "calibrated_probability")
