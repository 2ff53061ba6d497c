"""Binned views of features and scores: weight of evidence, drift and approval cutoffs.

Values are counted before they are ordered, so a value that many rows share costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrisk.functions import missing_double
from sparkrisk.operators.running import totals_before, with_tenths


def _long(df: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """(``keep``, feature, value) per row and column, without missing values."""
    wide = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(keep), columns, "feature", "value").where(~missing_double("value"))


def weight_of_evidence(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """How strongly each tenth of a feature's values speaks for label 0 against label 1.

    One row per feature and non-empty bin. Half a row is added to both classes of a bin, so
    that bins of one class stay finite. ``woe`` is above 0 where label 0 is overrepresented.
    """
    good, bad = F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)
    values = _long(df, columns, label).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows"), good.alias("good_rows"), bad.alias("bad_rows")
    )
    bins = with_tenths(values, "feature", "value", "rows").groupBy("feature", "bin").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[F.sum(c).alias(c) for c in ("rows", "good_rows", "bad_rows")],
    )
    all_good, all_bad = (df.agg(F.nullif(c, F.lit(0))).scalar() for c in (good, bad))
    shares = bins.withColumns(
        {"g": (F.col("good_rows") + 0.5) / all_good, "b": (F.col("bad_rows") + 0.5) / all_bad}
    ).withColumn("woe", F.log(F.col("g") / F.col("b")))
    values = shares.groupBy("feature").agg(F.sum((F.col("g") - F.col("b")) * F.col("woe")).alias("information_value"))
    return shares.join(values, "feature").select(
        "feature", "bin", "min_value", "max_value", "rows", "bad_rows", "woe", "information_value"
    )


def population_stability(baseline: DataFrame, later: DataFrame, columns: list[str], least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each column over the tenths of its baseline values.

    Shares below ``least_share`` count as that. Null when either side has no values.
    """
    sides = _long(baseline, columns).withColumn("is_later", F.lit(0)).unionByName(
        _long(later, columns).withColumn("is_later", F.lit(1))
    )
    values = sides.groupBy("feature", "value").agg(
        F.count_if(F.col("is_later") == 0).alias("baseline_rows"), F.count_if(F.col("is_later") == 1).alias("later_rows")
    )
    bins = with_tenths(values, "feature", "value", "baseline_rows").groupBy("feature", "bin").agg(
        F.sum("baseline_rows").alias("p_rows"), F.sum("later_rows").alias("q_rows")
    )
    totals = bins.groupBy("feature").agg(F.sum("p_rows").alias("baseline_rows"), F.sum("q_rows").alias("later_rows"))
    p, q = (
        F.greatest(F.try_divide(F.col(rows), F.nullif(F.col(total), F.lit(0))), F.lit(least_share))
        for rows, total in (("p_rows", "baseline_rows"), ("q_rows", "later_rows"))
    )
    # A bin that is empty on both sides has equal shares and adds nothing.
    index = bins.join(totals, "feature").groupBy("feature", "baseline_rows", "later_rows").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    names = baseline.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    zero, both = F.lit(0).cast("long"), (F.col("baseline_rows") > 0) & (F.col("later_rows") > 0)
    return names.join(index, "feature", "left").select(
        "feature",
        F.coalesce("baseline_rows", zero).alias("baseline_rows"),
        F.coalesce("later_rows", zero).alias("later_rows"),
        F.when(both, F.col("psi")).alias("psi"),
    )


def approval_cutoffs(df: DataFrame, group: str = "model", label: str = "label", score: str = "probability") -> DataFrame:
    """What each distinct score would approve as the highest score accepted.

    Rows without a score are left out. The largest ``separation`` of a group is its
    Kolmogorov-Smirnov statistic; it is null when the group lacks either class.
    """
    scores = df.where(~missing_double(score)).groupBy(group, F.col(score).alias("cutoff")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("bad"), F.count_if(F.col(label) == 0).alias("good")
    )
    counted = ["rows", "bad", "good"]
    totals = scores.groupBy(group).agg(*[F.sum(c).alias(f"all_{c}") for c in counted])
    below = totals_before(scores, group, [F.asc("cutoff")], counted).join(totals, group)
    approved, bad, good = (F.col(c) + F.col(f"{c}_before") for c in counted)
    return below.select(
        group,
        "cutoff",
        approved.alias("approved"),
        bad.alias("approved_high_risk"),
        (approved / F.col("all_rows")).alias("approval_rate"),
        (bad / approved).alias("bad_rate"),
        (F.try_divide(good, F.col("all_good")) - F.try_divide(bad, F.col("all_bad"))).alias("separation"),
    )
