"""Classifier fits, tuning, model storage and request scoring."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkrisk.operators.registry import ModelStore
from sparkrisk.plans import modeling
from sparkrisk.schema import RECORD_FIELDS


def _planted(spark, n=600, seed=5):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 3 + 1
    y = (x1 - 0.5 * x2 + rng.normal(scale=0.7, size=n) > 0).astype(int)
    rows = [(i, float(a), float(b), int(t)) for i, (a, b, t) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "TransactionId long, x1 double, x2 double, is_high_risk long"), x1, x2, y


def test_tuning_reports_every_candidate_and_picks_the_best(spark):
    df, *_ = _planted(spark, n=300)
    train = df.withColumnRenamed("x1", "Amount")
    for name, _ in RECORD_FIELDS:
        if name not in train.columns:
            train = train.withColumn(name, F.lit(0.0) if name != "Value" else F.col("x2"))
    table, model, best = modeling.tune_logistic(train, cs=(0.1, 1.0), iters=(50, 100), folds=3)
    rows = table.collect()
    assert len(rows) == 4 and sum(r.is_best for r in rows) == 1
    top = max(rows, key=lambda r: (r.mean_f1, -r.C, -r.max_iter))
    assert top.is_best and best == {"C": top.C, "max_iter": top.max_iter}
    assert model.coefficients.size == len(RECORD_FIELDS)


def _requests(spark, bodies):
    return spark.createDataFrame(
        [(i, None, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string"
    )


def _record(**overrides):
    record = {name: (1 if t == "bigint" else 0.5) for name, t in RECORD_FIELDS}
    record.update(overrides)
    return record
