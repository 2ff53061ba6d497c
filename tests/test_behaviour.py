"""Summaries, sessions, groups, patterns and estimates against brute-force versions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from sparkrisk.operators import behaviour, calibration, day_summaries, intervals
from sparkrisk.operators.groups import connected_groups
from sparkrisk.operators.metrics import evaluation_summary
from sparkrisk.schema import TRANSACTION_SCHEMA
from sparkrisk.streaming import sessions

START = dt.datetime(2023, 1, 30)


def test_periods_from_daily_summaries(spark, scratch):
    rng = random.Random(1)
    rows = [(START + dt.timedelta(hours=i // 12), rng.choice(["", "a", " a", "A", None]), rng.choice([None, rng.gauss(0, 9)]), i)
            for i in range(12_000)]
    schema = "t timestamp_ntz, word string, x double, id long"
    df = spark.createDataFrame([*rows, (None, "late", 1e9, -1)], schema)
    day_summaries.summarise_days(df, "t", ["x"]).write.parquet(scratch + "/days")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))

    def described():
        found = day_summaries.describe_periods(spark.read.parquet(scratch + "/days"), periods)
        return {(r.period, r.column_name): r for r in found.collect()}

    got = described()
    assert {p for p, _ in got} == {"all", "2023-01", "2023-02", "2023-03"}
    for period in ("all", "2023-01", "2023-03"):
        part = [r for r in rows if period in ("all", r[0].strftime("%Y-%m"))]
        values = sorted(r[2] for r in part if r[2] is not None)
        x, word, ids = (got[period, c] for c in ("x", "word", "id"))
        assert (x["count"], x.min, x.max) == (len(values), values[0], values[-1])
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert x[name] in values
            assert values.index(x[name]) <= (p + 0.02) * len(values) and values.index(x[name]) + 1 >= (p - 0.02) * len(values)
        assert (word.distinct_values, word["count"]) == (4, sum(r[1] is not None for r in part)) and word.min is None
        assert ids.distinct_values == pytest.approx(len(part), rel=0.1)

    late = spark.createDataFrame([(dt.datetime(2023, 3, 2), "new", 1e6, 5)], schema)
    day_summaries.summarise_days(late, "t", ["x"]).write.mode("append").parquet(scratch + "/days")
    after = described()
    assert (after["2023-03", "x"].max, after["all", "word"].distinct_values) == (1e6, 5)
    exact = lambda r: (r["count"], r.distinct_values, r.min, r.max)
    assert all(exact(after[k]) == exact(got[k]) for k in got if k[0] in ("2023-01", "2023-02"))


def _transactions(spark, events):
    """Made-up raw transactions from (customer, time, amount)."""
    rows = []
    for i, (customer, time, amount) in enumerate(events):
        row = dict.fromkeys(f.name for f in TRANSACTION_SCHEMA)
        row |= {"TransactionId": f"TransactionId_{i}", "CustomerId": customer and f"CustomerId_{customer}", "TransactionStartTime": time, "Amount": amount}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_late_rows_join_sessions(spark, scratch):
    events = [(1, "2023-01-01 10:00:00", 5.0), (1, "2023-01-01 10:30:00", None), (1, "2023-01-01 11:01:00", 2.0),
              (2, "2023-01-01 23:50:00", -1.0), (2, "2023-01-02 00:20:00", math.nan), (None, "2023-01-01 10:00:00", 1.0), (3, None, 1.0)]
    _transactions(spark, events).write.parquet(f"{scratch}/in/1")
    clock = lambda *hm: dt.datetime(2023, 1, 1, *hm)
    run = lambda: [tuple(r) for r in sessions.session_stream(spark, f"{scratch}/in/*", f"{scratch}/out").collect()]
    overnight = (2, clock(23, 50), dt.datetime(2023, 1, 2, 0, 20), 2, -1.0)
    assert_same_rows(run(), [(1, clock(10), clock(10, 30), 2, 5.0), (1, clock(11, 1), clock(11, 1), 1, 2.0), overnight])
    # A row between two sessions of customer 1, together with copies of all earlier rows.
    late = _transactions(spark, [*events, (1, "2023-01-01T10:45:00Z", 1.0), (4, "junk", 1.0)])
    late.write.parquet(f"{scratch}/in/2")
    assert_same_rows(run(), [(1, clock(10), clock(11, 1), 4, 8.0), overnight])


def test_sessions_are_the_same_for_any_batches(spark, scratch):
    rng = random.Random(3)
    minutes = lambda: (START + dt.timedelta(minutes=rng.randrange(0, 6000, 5))).strftime("%Y-%m-%d %H:%M:%S")
    df = _transactions(spark, [(rng.choice([1, 1, 1, 2, 3]), minutes(), 1.0) for _ in range(400)])
    results = []
    for batches in (1, 4):
        part = F.pmod(F.xxhash64("TransactionId"), F.lit(batches))
        for i in range(batches):
            df.where(part == i).coalesce(1).write.parquet(f"{scratch}/{batches}/in/{i}")
        found = sessions.session_stream(spark, f"{scratch}/{batches}/in/*", f"{scratch}/{batches}/out", max_files_per_trigger=1)
        results.append([tuple(r) for r in found.collect()])
    assert_same_rows(*results)
    assert sum(r[3] for r in results[0]) == 400 and len(results[0]) > 20


@pytest.mark.parametrize("shape", ["random", "chain", "common"])
def test_groups_equal_union_find(spark, shape):
    rng = random.Random(7)
    if shape == "random":
        shared = [(rng.randrange(300), rng.choice("ab"), rng.choice([None, *range(300)])) for _ in range(330)]
    elif shape == "chain":  # in random order
        order = rng.sample(range(500), 500)
        shared = [(order[i + k], "a", i) for i in range(499) for k in (0, 1)]
    else:
        shared = [(i, "a", 1) for i in range(5, 900)] + [(i, "b", i // 2) for i in range(1000)]
    root = {m: m for m, _, _ in shared}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    first = {}
    for m, *thing in shared:
        if thing[1] is not None:
            low, high = sorted((find(m), find(first.setdefault(tuple(thing), m))))
            root[high] = low
    got = connected_groups(spark.createDataFrame(shared * 2, "m long, kind string, id long"), "m").collect()
    found = {r.m: r.group_id for r in got}
    assert len(found) == len(got) and {m: found.get(m, m) for m in root} == {m: find(m) for m in root}


def test_no_groups(spark):
    assert connected_groups(spark.createDataFrame([(1, 5), (2, None)], "m long, id long"), "m").count() == 0


def test_calibration_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(m, round(rng.random(), 2) if m == "a" else rng.random() ** 3, 0) for m in "ab" for _ in range(400)]
    rows = [(m, s, int(rng.random() < s)) for m, s, _ in rows] + [("a", None, 1), ("a", math.nan, 1), ("none", None, 0)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # many ranges
    try:
        got = calibration.calibrate(spark.createDataFrame(rows, "model string, probability double, label int")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = []
    for model in "ab":
        cells = defaultdict(lambda: [0, 0])
        for m, s, y in rows:
            if m == model and s is not None and s == s:
                cells[s][0] += 1
                cells[s][1] += y
        scores = sorted(cells)
        totals = np.cumsum([[0, 0], *(cells[s] for s in scores)], axis=0)
        share = lambda i, j: (totals[j][1] - totals[i][1]) / (totals[j][0] - totals[i][0])
        for i, s in enumerate(scores):
            fitted = max(min(share(j, k) for k in range(i + 1, len(scores) + 1)) for j in range(i + 1))
            want.append((model, s, *cells[s], fitted))
    assert_same_rows([tuple(r) for r in got], want)


def test_intervals_are_those_of_resampled_rows(spark):
    rng = np.random.default_rng(9)
    score = rng.random(300).round(2)
    label = (rng.random(300) < score).astype(int)
    guess = (score > 0.6).astype(int)
    rows = [("m", int(y), int(g), float(s)) for y, g, s in zip(label, guess, score)]
    rows += [("rule", 1, 0, None), ("rule", 0, 0, None), ("one class", 1, 1, 0.5)]
    df = spark.createDataFrame(rows, "model string, label int, prediction int, probability double")
    got = {(r.model, r.metric): r for r in intervals.metric_intervals(df).collect()}
    assert got == {(r.model, r.metric): r for r in intervals.metric_intervals(df.repartition(5).orderBy("label")).collect()}
    values = {r.model: r for r in evaluation_summary(df).collect()}
    assert all(r.value == values[m][k] for (m, k), r in got.items()) and len(got) == 15
    assert got["rule", "roc_auc"][2:] == got["one class", "roc_auc"][2:] == (None, None, None)

    samples = defaultdict(list)
    for _ in range(3000):
        w = rng.poisson(1, 300)
        tp, fp, fn = (int(w[(label == y) & (guess == g)].sum()) for y, g in ((1, 1), (0, 1), (1, 0)))
        samples["accuracy"].append(w[label == guess].sum() / w.sum())
        samples["precision"].append(tp / (tp + fp))
        samples["recall"].append(tp / (tp + fn))
        samples["f1"].append(2 * tp / (2 * tp + fp + fn))
        p, n = w * label, w * (1 - label)
        above = (score[:, None] > score) + (score[:, None] == score) / 2
        samples["roc_auc"].append(p @ above @ n / (p.sum() * n.sum()))
    for metric, found in samples.items():
        low, high = np.quantile(found, [0.025, 0.975])
        room = (high - low) / 10 + 1 / 300
        assert abs(got["m", metric].lower - low) < room and abs(got["m", metric].upper - high) < room


def test_patterns_equal_exhaustive_counting(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["x", "y", None]), rng.choice([1, 2, 3]), rng.choice([None, 5, 6]), int(rng.random() < 0.1)) for _ in range(600)]
    df = spark.createDataFrame(rows, "a string, b long, c long, bad int")
    flagged = sum(r[3] for r in rows)
    want = []
    for pattern in itertools.product(["x", "y", None], [1, 2, 3, None], [5, 6, None]):
        covered = [r for r in rows if all(p is None or p == v for p, v in zip(pattern, r))]
        bad = sum(r[3] for r in covered)
        if any(p is not None for p in pattern) and bad and 100 * bad >= 20 * flagged:
            want.append((*pattern, len(covered), bad, bad / len(covered), bad / len(covered) / (flagged / len(rows))))
    assert_same_rows([tuple(r) for r in behaviour.frequent_patterns(df, ["a", "b", "c"], "bad", 20).collect()], want)
    assert behaviour.frequent_patterns(df.where("bad = 0"), ["a", "b", "c"], "bad").count() == 0


def test_time_to_return_by_hand(spark):
    day = lambda n, hour=0: dt.datetime(2023, 1, n, hour)
    rows = [(1, day(1)), (1, day(3)), (1, day(3, 9)), (1, day(6)), (None, day(20)), (2, None)]
    df = lambda extra: spark.createDataFrame(rows + extra, "c long, t timestamp_ntz")
    got = [tuple(r) for r in behaviour.time_to_return(df([(3, day(10))]), "c", "t").collect()]
    assert_same_rows(got, [(2, 3, 1, 2 / 3), (3, 2, 1, 1 / 3)])
    # Without the later customer, the last gap has no length and all gaps end.
    assert_same_rows([tuple(r) for r in behaviour.time_to_return(df([]), "c", "t").collect()], [(2, 2, 1, 0.5), (3, 1, 1, 0.0)])
