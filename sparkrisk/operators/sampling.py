"""Exact, seeded, stratified train/test splits and cross-validation folds.

Rows are ordered within each class by a seeded 64-bit hash of the row key (ties,
which need equal keys, are broken by the key). A split or fold boundary is then
a rank cut: "the r-th row of class c in that order". The cuts are found without
ranking every row in one place:

1. count rows per (class, top 16 bits of the hash) - a grouped aggregate with
   map-side combine, at most 65,536 rows per class;
2. running sums over that small table locate the bucket holding each cut;
3. only the rows of those boundary buckets (about n / 65,536 per cut) are
   ranked, giving the exact (hash, key) of every cut row.

Each row is finally assigned by comparing its own (hash, key) with the cuts of its class,
which are a small table joined to the rows. Classes may be many; the key must be unique.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrisk.config import run_dir

_BUCKET_SHIFT = 48


def _place(key: str, seed: int) -> Column:
    """A row's place in the seeded order: a 64-bit hash of its key, then the key."""
    return F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("hash"), F.col(key).alias("key"))


def _written(df: DataFrame) -> DataFrame:
    """A small table written and read back, so that Spark knows its size when joining it."""
    folder = run_dir(df.sparkSession, "cuts")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _cuts(df: DataFrame, label: Column, key: str, seed: int, ranks: DataFrame) -> DataFrame:
    """The place (``cut``) of the row at each 1-based ``rank`` of a ``class``."""
    rows = df.select(label.alias("c"), _place(key, seed).alias("place")).withColumn(
        "bucket", F.shiftright("place.hash", _BUCKET_SHIFT)
    )
    until = Window.partitionBy("c").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = rows.groupBy("c", "bucket").agg(F.count(F.lit(1)).alias("n")).withColumn("last", F.sum("n").over(until))
    inside = (F.col("rank") > F.col("last") - F.col("n")) & (F.col("rank") <= F.col("last"))
    bounds = _written(
        counts.join(ranks, F.col("c").eqNullSafe(F.col("class")) & inside).select(
            "class", "rank", F.col("bucket").alias("own"), (F.col("rank") - F.col("last") + F.col("n")).alias("nth")
        )
    )
    same = F.col("c").eqNullSafe(F.col("class")) & (F.col("bucket") == F.col("own"))
    order = Window.partitionBy("c", "bucket").orderBy("place")
    near = rows.join(bounds, same, "left_semi").withColumn("at", F.row_number().over(order))
    return near.join(bounds, same & (F.col("at") == F.col("nth"))).select("class", "rank", F.col("place").alias("cut"))


def _with_cuts(df: DataFrame, label: str, cuts: DataFrame) -> DataFrame:
    """Every row with the sorted ``__cuts`` of its class, null if it has none."""
    per_class = cuts.groupBy("class").agg(F.sort_array(F.collect_list("cut")).alias("__cuts"))
    return df.join(_written(per_class), F.col(label).eqNullSafe(F.col("class")), "left").drop("class")


def stratified_split(
    df: DataFrame,
    label: str = "is_high_risk",
    key: str = "TransactionId",
    test_share: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly t = ceil(share * n) test rows.

    A class of n_c rows gets floor(t * n_c / n) of them, and the classes with the largest
    remainders get the rest. Fails when a class has a single row, which cannot be on both sides.
    """
    counts = _written(df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n")))
    rows, least = counts.agg(F.sum("n"), F.min("n")).first()
    if least == 1:
        raise ValueError(f"a class of {label} has a single row; it cannot be stratified")
    wanted = math.ceil(test_share * (rows or 0) - 1e-9)
    share = F.col("n").cast("decimal(38,0)") * F.lit(wanted)
    quotas = counts.select("class", F.floor(share / F.lit(rows or 1)).cast("long").alias("base"), (share % F.lit(rows or 1)).alias("rest"))
    spare = wanted - (quotas.agg(F.sum("base")).first()[0] or 0)
    more = quotas.orderBy(F.desc("rest"), F.col("class").cast("string")).limit(spare).select(F.col("class").alias("chosen"))
    ranks = quotas.join(more, F.col("class").eqNullSafe(F.col("chosen")) , "left").select(
        "class", (F.col("base") + F.col("chosen").isNotNull().cast("long")).alias("rank")
    )
    is_test = _place(key, seed) <= F.col("__cuts")[0]
    marked = _with_cuts(df, label, _cuts(df, F.col(label), key, seed, ranks))
    return marked.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("__cuts")


def stratified_folds(
    df: DataFrame,
    label: str = "is_high_risk",
    key: str = "TransactionId",
    k: int = 5,
    seed: int = 42,
    fold_col: str = "fold",
) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    counts = df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    # Fold j starts after floor(j * n / k) rows; classes smaller than k skip the first folds.
    ranks = counts.select("class", F.explode(F.expr(f"transform(sequence(1, {k - 1}), j -> j * n div {k})")).alias("rank"))
    marked = _with_cuts(df, label, _cuts(df, F.col(label), key, seed, ranks.where("rank > 0")))
    skipped = F.lit(k - 1) - F.coalesce(F.size("__cuts"), F.lit(0))
    place = _place(key, seed)
    past = F.size(F.filter("__cuts", lambda cut: place > cut))
    fold = F.when(F.col("__cuts").isNull(), F.lit(k - 1)).otherwise(skipped + past)
    return marked.withColumn(fold_col, fold.cast("int")).drop("__cuts")


def grouped_split(
    df: DataFrame,
    group: str = "CustomerId",
    test_share: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` so that exactly ceil(share * g) of the g distinct groups are test.

    Every row of a test group is 'test' and no group is on both sides. The
    group choice is a hash cut, so rows are assigned by a projection, not a join.
    """
    groups = df.select(group).where(F.col(group).isNotNull()).distinct()
    g = groups.count()
    t = math.ceil(test_share * g - 1e-9)
    if t == 0:
        return df.withColumn(split_col, F.lit("train"))
    ranks = df.sparkSession.createDataFrame([(0, t)], "class int, rank long")
    cut = _cuts(groups, F.lit(0), group, seed, ranks).first().cut
    place, last = _place(group, seed), F.struct(F.lit(cut["hash"]).alias("hash"), F.lit(cut["key"]).alias("key"))
    is_test = F.col(group).isNotNull() & (place <= last)
    return df.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def class_distribution(split_df: DataFrame, label: str = "is_high_risk", split_col: str = "split") -> DataFrame:
    """Rows and share of each class within each split."""
    counts = split_df.groupBy(split_col, label).agg(F.count(F.lit(1)).alias("row_count"))
    per_split = Window.partitionBy(split_col)
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(per_split))
