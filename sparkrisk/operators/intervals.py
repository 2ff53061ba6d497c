"""Confidence intervals of classifier metrics by a Poisson bootstrap.

In each sample, every row occurs a random number of times, Poisson with mean 1. Rows that
count alike can be drawn together: n of them occur Poisson(n) times in all. So accuracy,
precision, recall and F1 need one draw for each cell of the confusion matrix, and ROC-AUC
one for each distinct score and class. Draws are seeded by what they stand for, so the
intervals don't depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrisk.operators.metrics import evaluation_summary

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
#: Distinct scores drawn at a time.
_BLOCK = 256
_BOUNDS = "model string, metric string, lower double, upper double"


def metric_intervals(df: DataFrame, samples: int = 2000, seed: int = 42) -> DataFrame:
    """95 % intervals of each model's metrics.

    ``df`` has ``model``, ``label``, ``prediction`` and ``probability``. Returns one row per model and
    metric: ``value`` as in ``evaluation_summary``, ``lower`` and ``upper``, the 2.5 % and 97.5 %
    quantiles over ``samples`` samples. All three are null where the value is. Samples on
    which a metric is undefined don't count.
    """
    values = evaluation_summary(df).unpivot("model", METRICS, "metric", "value")
    bounds = _confusion_bounds(df, samples, seed).unionByName(_auc_bounds(df, samples, seed))
    known = F.col("value").isNotNull()
    return values.join(bounds, ["model", "metric"], "left").select(
        "model", "metric", "value", F.when(known, F.col("lower")).alias("lower"), F.when(known, F.col("upper")).alias("upper")
    )


def _generator(seed: int, *parts: str | float) -> np.random.Generator:
    return np.random.default_rng([seed, *(crc32(repr(x).encode()) for x in parts)])


def _bounds(model: str, metric: str, found: np.ndarray) -> tuple[str, str, float, float] | None:
    found = found[np.isfinite(found)]
    return (model, metric, *np.quantile(found, [0.025, 0.975])) if len(found) else None


def _table(rows: list) -> pd.DataFrame:
    return pd.DataFrame([r for r in rows if r], columns=["model", "metric", "lower", "upper"])


def _confusion_bounds(df: DataFrame, samples: int, seed: int) -> DataFrame:
    label, prediction = F.col("label") == 1, F.col("prediction") == 1
    same = F.col("label") == F.col("prediction")
    cells = df.groupBy("model").agg(
        F.count_if(label & prediction).alias("tp"),
        F.count_if(~label & prediction).alias("fp"),
        F.count_if(label & ~prediction).alias("fn"),
        F.count_if(~label & ~prediction & same).alias("right"),
        F.count_if(~label & ~prediction & ~same).alias("wrong"),
    )

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, *counts in batch.itertuples(index=False):
                tp, fp, fn, right, wrong = _generator(seed, model).poisson(np.array(counts)[:, None], (5, samples))
                total = tp + fp + fn + right + wrong
                with np.errstate(invalid="ignore"):
                    found = {"accuracy": (tp + right) / total}
                for name, part, whole in (("precision", tp, tp + fp), ("recall", tp, tp + fn), ("f1", 2 * tp, 2 * tp + fp + fn)):
                    found[name] = np.where(total > 0, part / np.maximum(whole, 1), np.nan)
                yield _table([_bounds(model, name, x) for name, x in found.items()])

    return cells.mapInPandas(draw, _BOUNDS)


def _auc_bounds(df: DataFrame, samples: int, seed: int) -> DataFrame:
    """Each task adds up its range of scores for all samples; a model's ranges are then put together."""
    cells = (
        df.where("probability is not null")
        .groupBy("model", "probability")
        .agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") != 1).alias("negatives"))
    )
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = cells.repartitionByRange(ranges, "model", "probability").sortWithinPartitions("model", "probability")
    sums = ordered.mapInPandas(
        partial(_range_sums, samples=samples, seed=seed),
        "model string, first double, positives array<double>, negatives array<double>, area array<double>",
    )

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        positives, negatives, area = np.zeros((3, samples))
        for _, part in parts.sort_values("first").iterrows():
            area += part["area"] + part["positives"] * negatives
            positives += part["positives"]
            negatives += part["negatives"]
        with np.errstate(invalid="ignore", divide="ignore"):
            return _table([_bounds(parts["model"].iloc[0], "roc_auc", area / (positives * negatives))])

    return sums.groupBy("model").applyInPandas(combine, _BOUNDS)


def _range_sums(batches: Iterator[pd.DataFrame], samples: int, seed: int) -> Iterator[pd.DataFrame]:
    """Positives, negatives and ordered pairs of each sample, for every model in a range of scores."""
    model, first, sums = None, 0.0, np.zeros((3, samples))
    for batch in batches:
        for name, cells in batch.groupby("model", sort=False):
            if name != model:
                if model is not None:
                    yield pd.DataFrame([[model, first, *sums]], columns=["model", "first", "positives", "negatives", "area"])
                model, first, sums = name, cells["probability"].iloc[0], np.zeros((3, samples))
            for start in range(0, len(cells), _BLOCK):
                part = cells.iloc[start : start + _BLOCK]
                drawn = np.stack([
                    _generator(seed, model, float(score)).poisson([[p], [n]], (2, samples))
                    for score, p, n in part[["probability", "positives", "negatives"]].itertuples(index=False)
                ])
                positives, negatives = drawn[:, 0].astype(float), drawn[:, 1].astype(float)
                below = sums[1] + np.cumsum(negatives, axis=0) - negatives
                sums += [positives.sum(0), negatives.sum(0), (positives * (below + negatives / 2)).sum(0)]
    if model is not None:
        yield pd.DataFrame([[model, first, *sums]], columns=["model", "first", "positives", "negatives", "area"])
