"""Profiles, exact stratified sampling and evaluation metrics on small built tables."""

import contextlib
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrisk.operators import metrics, profiling, sampling


def _values(spark, xs, name="v"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} double")


def test_box_summary_and_outliers(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 10])] + [("n", float("nan")), ("m", None)],
                               "TransactionId string, v double")
    row = profiling.box_summary(df, ["v"]).first()
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 4.75)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 3.0, 1)
    assert [r.value for r in profiling.outlier_rows(df, ["v"]).collect()] == [10.0]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    out = {(r.x, r.y): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("b", "a")] is None and out[("a", "a")] is None
    assert out[("b", "b")] == pytest.approx(1.0)


def test_histogram_edges(spark):
    rows = {r.bin: r.row_count for r in profiling.histogram(_values(spark, [0.0, 10.0]), ["v"]).collect()}
    assert rows[1] == 1 and rows[30] == 1 and sum(rows.values()) == 2 and len(rows) == 30
    const = profiling.histogram(_values(spark, [4.0, 4.0]), ["v"]).collect()
    assert min(r.lower for r in const) == 3.5 and max(r.upper for r in const) == 4.5
    assert sum(r.row_count for r in const) == 2


def test_histogram_bin_boundaries_match_the_stated_rule(spark):
    rng = random.Random(1)
    xs = [round(rng.uniform(-50, 50), 2) for _ in range(500)] + [-50.0, 50.0, 0.0]
    out = profiling.histogram(_values(spark, xs), ["v"]).collect()
    for r in out:
        want = sum(1 for x in xs if r.lower <= x < r.upper or (r.bin == 30 and x >= r.lower))
        assert r.row_count == want


def test_density_matches_brute_force_and_binned_is_within_bound(spark):
    rng = np.random.default_rng(7)
    xs = list(np.round(rng.lognormal(3, 1, 400), 2)) + [float("nan")]
    df = _values(spark, [float(x) for x in xs])
    exact = {r.point: r for r in profiling.density_estimate(df, ["v"]).collect()}
    v = np.array([x for x in xs if not math.isnan(x)])
    h = v.std(ddof=1) * len(v) ** (-0.2)
    for i in (0, 57, 199):
        x = exact[i].x
        want = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert exact[i].density == pytest.approx(want, rel=1e-9, abs=1e-15)
        assert exact[i].scaled == pytest.approx(want * len(v) * (v.max() - v.min()) / 30, rel=1e-9)
    binned = {r.point: r for r in profiling.binned_density_estimate(df, ["v"]).collect()}
    assert set(binned) == set(exact)
    for i, r in binned.items():
        assert r.x == exact[i].x
        assert abs(r.density - exact[i].density) <= 0.02 / h
    assert profiling.density_estimate(_values(spark, [1.0, 1.0]), ["v"]).count() == 0


def test_approximate_profiles_stay_within_bounds(spark):
    rng = random.Random(3)
    xs = [float(rng.randint(0, 50000)) for _ in range(20000)]
    df = spark.createDataFrame([(x, int(x) % 7, str(int(x) % 90)) for x in xs], "a double, b long, c string")
    approx = {r.column_name: r.distinct_values for r in profiling.approx_distinct_counts(df).collect()}
    exact = {r.column_name: r.distinct_values for r in profiling.distinct_counts(df).collect()}
    assert approx["b"] == exact["b"] and approx["c"] == exact["c"]
    assert abs(approx["a"] - exact["a"]) <= 0.1 * exact["a"]
    q = profiling.approx_quantiles(df, ["a"]).first()
    ordered = sorted(xs)
    n = len(ordered)
    for p, got in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        ranks = [i + 1 for i, x in enumerate(ordered) if x == got]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
    small = profiling.approx_quantiles(_values(spark, [5.0, 1.0, 3.0, 2.0, 4.0]), ["v"]).first()
    assert (small.min, small.q50, small.max) == (1.0, 3.0, 5.0)


def test_missing_duplicate_and_overview(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), (None, float("nan")), (None, float("nan")), ("", 2.0)], "s string, x double"
    )
    miss = {r.column_name: r.missing for r in profiling.missing_counts(df).collect()}
    assert miss == {"s": 2, "x": 2, "(all)": 4}
    assert profiling.duplicate_count(df).first()[0] == 2
    over = {r.column_name: (r.position, r.data_type, r.non_null, r.row_count, r.column_count)
            for r in profiling.table_overview(df).collect()}
    assert over == {"s": (1, "string", 3, 5, 2), "x": (2, "double", 3, 5, 2)}


def test_value_counts_rank_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), ("b",), (None,)], "c string")
    out = [(r.value, r.row_count, r["rank"]) for r in profiling.value_counts(df, ["c"]).orderBy("rank").collect()]
    assert out == [("a", 2, 1), ("b", 2, 2), ("B", 1, 3)]


def _labelled(spark, n0, n1):
    rows = [(i, 0) for i in range(n0)] + [(n0 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "TransactionId long, is_high_risk long")


def test_stratified_split_quota_is_exact_and_repeatable(spark):
    df = _labelled(spark, 80, 20)
    split = sampling.stratified_split(df)
    counts = {(r.split, r.is_high_risk): r["count"] for r in split.groupBy("split", "is_high_risk").count().collect()}
    assert counts[("test", 0)] == 16 and counts[("test", 1)] == 4
    again = sampling.stratified_split(df.repartition(5))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in again.collect())
    uneven = spark.createDataFrame([(i, min(max(i - 4, 0) // 3, 2)) for i in range(13)], "TransactionId long, c long")
    assert {r.c: r["count"] for r in uneven.groupBy("c").count().collect()} == {0: 7, 1: 3, 2: 3}
    test = sampling.stratified_split(uneven, "c").where("split = 'test'").groupBy("c").count()
    assert {r.c: r["count"] for r in test.collect()} == {0: 1, 1: 1, 2: 1}
    with pytest.raises(ValueError):
        sampling.stratified_split(_labelled(spark, 10, 1))


def test_folds_are_balanced_within_each_class(spark):
    df = _labelled(spark, 103, 17)
    folds = sampling.stratified_folds(df, k=5)
    for cls in (0, 1):
        sizes = [r["count"] for r in folds.filter(f"is_high_risk = {cls}").groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_grouped_split_keeps_customers_whole(spark):
    rows = [(i, i % 37) for i in range(500)]
    df = spark.createDataFrame(rows, "TransactionId long, CustomerId long")
    split = sampling.grouped_split(df)
    sides = split.groupBy("CustomerId").agg({"split": "collect_set"}).collect()
    assert all(len(r[1]) == 1 for r in sides)
    assert sum(1 for r in sides if r[1] == ["test"]) == math.ceil(0.2 * 37)


def _outputs(spark, rows):
    return spark.createDataFrame(rows, "model string, row_id long, label long, prediction long, probability double")


def test_precision_recall_f1_reference_counts(spark):
    rows = ([("m", 0, 1, 1, 0.9)] * 87 + [("m", 0, 0, 1, 0.8)] * 15 + [("m", 0, 1, 0, 0.2)] * 27
            + [("m", 0, 0, 0, 0.1)] * 271)
    df = _outputs(spark, rows)
    r = metrics.precision_recall_f1(df).first()
    assert (r.tp, r.fp, r.fn) == (87, 15, 27)
    assert (round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (0.852941, 0.763158, 0.805556)
    assert metrics.accuracy(df).first().accuracy == pytest.approx(0.895)


def test_roc_auc_ties_count_half_and_brute_force(spark):
    df = _outputs(spark, [("m", 1, 0, 0, 0.1), ("m", 2, 0, 0, 0.5), ("m", 3, 1, 1, 0.5), ("m", 4, 1, 1, 0.9)])
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(0.875)
    rng = random.Random(11)
    rows = [("r", i, rng.randint(0, 1), 0, round(rng.random(), 2)) for i in range(3000)]
    rows += [("none", i, i % 2, 0, None) for i in range(10)] + [("one", i, 1, 1, 0.3) for i in range(5)]
    got = {r.model: r.roc_auc for r in metrics.roc_auc(_outputs(spark, rows)).collect()}
    pos = [r[4] for r in rows if r[0] == "r" and r[2] == 1]
    neg = [r[4] for r in rows if r[0] == "r" and r[2] == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got["r"] == pytest.approx(want, rel=1e-12)
    assert got["none"] is None and got["one"] is None


def test_classification_report_rows(spark):
    df = _outputs(spark, [("m", 1, 0, 0, None), ("m", 2, 0, 1, None), ("m", 3, 1, 1, None), ("m", 4, 1, 1, None)])
    rep = {r["item"]: r for r in metrics.classification_report(df).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert (rep["0"].precision, rep["0"].recall, rep["0"].support) == (1.0, 0.5, 2)
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == 1.0
    assert rep["accuracy"].f1 == 0.75 and rep["accuracy"].precision is None and rep["accuracy"].support == 4
    assert rep["macro avg"].f1 == pytest.approx((rep["0"].f1 + rep["1"].f1) / 2)


def test_compare_models_uses_shared_rows_and_unique_ranks(spark):
    rows = [("a", i, i % 2, i % 2, 0.5) for i in range(10)] + [("b", i, i % 2, 1, 0.5) for i in range(5)]
    out = {r.model: r for r in metrics.compare_models(_outputs(spark, rows)).collect()}
    assert out["a"].rows == 5 and out["b"].rows == 5
    assert sorted(r["rank"] for r in out.values()) == [1, 2] and out["a"]["rank"] == 1


def test_order_statistics_with_infinite_values(spark):
    values = [float("-inf")] * 3 + [float(i % 90) for i in range(400)] + [1e300, float("inf"), float("inf")]
    long = spark.createDataFrame([("v", v) for v in values], "column_name string, value double")
    ranks = [0, 2, 3, 150, 402, 403, 405]
    got = profiling.order_statistics(long, {"v": ranks}, buckets=8, collect_limit=5)
    assert got == {("v", k): sorted(values)[k] for k in ranks}


def test_order_statistics_match_sorting_with_ties_skew_and_bad_seeds(spark):
    rng = random.Random(5)
    # A third of the values are one repeated amount; the rest are spread over a wide range.
    xs = [1000.0] * 700 + [round(rng.lognormvariate(5, 3), 2) for _ in range(1400)] + [-3.5, 0.0]
    long = spark.createDataFrame([("v", x) for x in xs], "column_name string, value double")
    ordered = sorted(xs)
    ranks = [0, 1, 699, 700, 1050, 2000, len(xs) - 1]
    got = profiling.order_statistics(long, {"v": ranks}, buckets=8, collect_limit=20)
    assert got == {("v", k): ordered[k] for k in ranks}
    wrong = {("v", k): (5000.0, 6000.0) for k in ranks}
    seeded = profiling.order_statistics(long, {"v": ranks}, seeds=wrong, buckets=8, collect_limit=20)
    assert seeded == {("v", k): ordered[k] for k in ranks}


def test_more_classes_than_fit_a_plan(spark):
    # 11,000 classes of 3 rows and one of 9,000.
    df = spark.range(42000).selectExpr("id as TransactionId", "if(id < 33000, id % 11000, -1) as c")
    split = sampling.stratified_split(df, "c").groupBy("c").agg(
        F.count_if(F.col("split") == "test").alias("test"), F.count("split").alias("n")
    )
    rows = split.collect()
    assert len(rows) == 11001 and sum(r.test for r in rows) == 8400
    assert all(r.n * 8400 // 42000 <= r.test <= r.n * 8400 // 42000 + 1 for r in rows)
    folds = sampling.stratified_folds(df, "c", k=5).groupBy("c", "fold").count()
    spread = folds.groupBy("c").agg(F.max("count").alias("most"), F.min("fold").alias("lo"), F.max("fold").alias("hi"))
    assert spread.where("lo < 0 or hi > 4 or most > if(c = -1, 1800, 1)").count() == 0


def test_value_counts_of_unique_values(spark):
    df = spark.range(3000).selectExpr("lpad(id, 5, '0') as v")
    ranks = profiling.value_counts(df, ["v"]).collect()
    assert all(r["rank"] == int(r.value) + 1 for r in ranks) and len(ranks) == 3000


def test_distinct_counts_do_not_copy_rows_for_each_column(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "A", -0.0), (2, None, float("nan"))], "i long, t string, d double")
    counts = profiling.distinct_counts(df)
    assert {r.column_name: r.distinct_values for r in counts.collect()} == {"i": 2, "t": 2, "d": 1}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        counts.explain()
    assert "HashAggregate" in plan.getvalue() and "Expand" not in plan.getvalue()
