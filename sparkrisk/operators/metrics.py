"""Classifier evaluation over (model, label, prediction, probability) rows.

Every metric is a grouped aggregate per model. ROC-AUC is exact: scores are
grouped to distinct values with their positive and negative counts, and the
running count of negatives below each score is computed per score range
(probabilities bucketed into ``AUC_BUCKETS`` = 2^20 ranges, range totals turned into
offsets on a small table), so no single task has to order all scores of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 1 << 20


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(df: DataFrame, group: str = "model", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows and share of correct predictions per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def precision_recall_f1(
    df: DataFrame, group: str = "model", label: str = "label", prediction: str = "prediction", positive=1
) -> DataFrame:
    """Counts tp, fp, fn and precision, recall, F1 of the positive class (0 on an empty denominator)."""
    p, y = F.col(prediction) == positive, F.col(label) == positive
    counts = df.groupBy(group).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"), F.count_if(~p & y).alias("fn")
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        group,
        "tp",
        "fp",
        "fn",
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_report(
    df: DataFrame, group: str = "model", label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    by_label = df.groupBy(group, F.col(label).alias("__cls")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col(label) == F.col(prediction)).alias("tp"),
    )
    by_pred = df.groupBy(group, F.col(prediction).alias("__cls")).agg(F.count(F.lit(1)).alias("predicted"))
    classes = by_label.join(by_pred, [group, "__cls"], "full").select(
        group,
        F.col("__cls").cast("string").alias("item"),
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    per_class = classes.select(
        group,
        "item",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("predicted") + F.col("support")).alias("f1"),
        F.col("support").cast("long").alias("support"),
    )
    totals = per_class.groupBy(group).agg(
        F.sum("support").alias("__all"),
        F.avg("precision").alias("__mp"),
        F.avg("recall").alias("__mr"),
        F.avg("f1").alias("__mf"),
        F.sum(F.col("precision") * F.col("support")).alias("__wp"),
        F.sum(F.col("recall") * F.col("support")).alias("__wr"),
        F.sum(F.col("f1") * F.col("support")).alias("__wf"),
    )
    correct = df.groupBy(group).agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("__acc"))
    summary = totals.join(correct, group).select(
        group,
        F.explode(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("item"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    F.col("__acc").alias("f1"),
                    F.col("__all").cast("long").alias("support"),
                ),
                F.struct(
                    F.lit("macro avg").alias("item"),
                    F.col("__mp").alias("precision"),
                    F.col("__mr").alias("recall"),
                    F.col("__mf").alias("f1"),
                    F.col("__all").cast("long").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("item"),
                    (F.col("__wp") / F.col("__all")).alias("precision"),
                    (F.col("__wr") / F.col("__all")).alias("recall"),
                    (F.col("__wf") / F.col("__all")).alias("f1"),
                    F.col("__all").cast("long").alias("support"),
                ),
            )
        ).alias("e"),
    ).select(group, "e.*")
    return per_class.unionByName(summary)


def roc_auc(
    df: DataFrame, group: str = "model", label: str = "label", score: str = "probability", positive=1
) -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    Null when a group lacks either class or has any null score (a model
    without probabilities). Scores are expected in [0, 1] for range bucketing;
    values outside still give exact results, only less evenly spread.
    """
    y = F.col(label) == positive
    counts = df.groupBy(group, score).agg(F.count_if(y).alias("__pos"), F.count_if(~y).alias("__neg"))
    return _area_under_curve(counts, group, score)


def _area_under_curve(counts: DataFrame, group: str, score: str) -> DataFrame:
    """``roc_auc`` from the positives (``__pos``) and negatives (``__neg``) of each distinct score."""
    per_score = counts.filter(F.col(score).isNotNull()).withColumn(
        "__bucket",
        F.least(F.greatest(F.floor(F.col(score) * AUC_BUCKETS), F.lit(0)), F.lit(AUC_BUCKETS - 1)),
    )
    bucket_totals = per_score.groupBy(group, "__bucket").agg(F.sum("__neg").alias("__bneg"))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.withColumn("__offset", F.coalesce(F.sum("__bneg").over(before), F.lit(0)))
    within = Window.partitionBy(group, "__bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(offsets, [group, "__bucket"]).withColumn(
        "__below", F.col("__offset") + F.coalesce(F.sum("__neg").over(within), F.lit(0))
    )
    area = ranked.groupBy(group).agg(
        F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") / 2.0)).alias("__area"),
        F.sum("__pos").alias("__p"),
        F.sum("__neg").alias("__n"),
    )
    # Adding up both counts keeps the columns that the other branches read, so that Spark reuses their exchange.
    missing = F.when(F.col(score).isNull(), F.col("__pos") + F.col("__neg")).otherwise(0)
    flags = counts.groupBy(group).agg(F.sum(missing).alias("__missing"))
    return flags.join(area, group, "left").select(
        group,
        F.when(
            (F.col("__missing") == 0) & (F.col("__p") > 0) & (F.col("__n") > 0),
            F.col("__area") / (F.col("__p").cast("double") * F.col("__n").cast("double")),
        ).alias("roc_auc"),
    )


def evaluation_summary(
    df: DataFrame, group: str = "model", label: str = "label", prediction: str = "prediction", score: str = "probability"
) -> DataFrame:
    """One row per group: rows, accuracy, precision, recall, f1 (class 1) and roc_auc.

    Rows are first counted by score, label and prediction; all metrics come from these counts.
    """
    p, y, n = F.col(prediction) == 1, F.col(label) == 1, F.col("__n")
    cells = df.groupBy(group, score, label, prediction).agg(F.count("*").alias("__n"))
    total = lambda which: F.coalesce(F.sum(F.when(which, n)), F.lit(0))
    per_score = cells.groupBy(group, score).agg(
        F.sum(n).alias("rows"),
        total(F.col(label) == F.col(prediction)).alias("__right"),
        total(p & y).alias("tp"),
        total(p & ~y).alias("fp"),
        total(~p & y).alias("fn"),
        total(y).alias("__pos"),
        total(~y).alias("__neg"),
    )
    tp, fp, fn = (F.sum(c) for c in ("tp", "fp", "fn"))
    counted = per_score.groupBy(group).agg(
        F.sum("rows").alias("rows"),
        (F.sum("__right") / F.sum("rows")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
    return counted.join(_area_under_curve(per_score, group, score), group)


def compare_models(
    df: DataFrame, group: str = "model", row: str = "row_id", **cols
) -> DataFrame:
    """Evaluate every model on the rows all models scored, ranked by F1 then name."""
    models = df.select(group).distinct()
    n_models = models.count()
    shared = (
        df.groupBy(row)
        .agg(F.count_distinct(group).alias("__m"))
        .filter(F.col("__m") == n_models)
        .select(row)
    )
    common = df.join(shared, row, "left_semi")
    summary = evaluation_summary(common, group, **cols)
    order = Window.orderBy(F.desc("f1"), F.asc(group))
    # One row per model: the ordering window runs over a handful of rows.
    return summary.withColumn("rank", F.row_number().over(order).cast("int"))
