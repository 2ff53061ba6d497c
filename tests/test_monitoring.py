"""Drift, backtests, explanations and end-to-end scoring."""

import math

import pytest
from sparkrisk.operators.scorecards import population_stability
from sparkrisk.plans import modeling
from sparkrisk.sources.csv_exports import file_headers, infer_column_types, typed_lines
from sparkrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def store_root(spark, tmp_path_factory):
    """A model store trained with a small grid."""
    import os

    folder = str(tmp_path_factory.mktemp("store"))
    table = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "training_rows")
    store = modeling.ModelStore(spark, f"{folder}/models")
    modeling.train_models(table, store, folder, (1.0,), (50,), (3,), (5,))
    return store.root


def test_population_stability_by_hand(spark):
    base = [float(i % 37) for i in range(200)] + [5.0] * 100 + [math.nan, None]
    later = [float(i % 50) - 3 for i in range(170)] + [None]
    frames = [spark.createDataFrame([(v, None) for v in side], "x double, y double") for side in (base, later)]
    got = {r.feature: r for r in population_stability(*frames, ["x", "y"]).collect()}
    known = sorted(v for v in base if v is not None and not math.isnan(v))
    edges = [next(v for v in known if 10 * sum(u <= v for u in known) >= k * len(known)) for k in range(1, 10)]

    def shares(side):
        bins = [sum(e < v for e in edges) for v in side]
        return [max(bins.count(b) / len(bins), 0.0001) for b in range(10)]

    p, q = shares(known), shares([v for v in later if v is not None])
    assert got["x"].psi == pytest.approx(sum((b - a) * math.log(b / a) for a, b in zip(p, q)))
    assert (got["x"].baseline_rows, got["x"].later_rows) == (300, 170)
    assert (got["y"].baseline_rows, got["y"].later_rows, got["y"].psi) == (0, 0, None)


def test_column_types_fit_every_cell(spark):
    # Export lines made up for the test; the third data line is short and the last repeats the header.
    lines = ["whole,big,real,text,none", '1,9223372036854775808,1e3,"a,b",NA', "-2,1,.5,NA,", "x,y", "NA,2,3,7,NA", "whole,big,real,text,none"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_number long, line string")
    got = [tuple(r) for r in infer_column_types(df, width=5).orderBy("position").collect()]
    assert got == [
        ("whole", 1, "bigint", 1), ("big", 2, "double", 0), ("real", 3, "double", 0), ("text", 4, "string", 1), ("none", 5, "string", 3)
    ]
    typed = typed_lines(df, [(r[0], r[2]) for r in got]).orderBy("line_number").collect()
    assert [r.whole for r in typed] == [1, -2, None] and typed[0].text == "a,b" and typed[1].real == 0.5


def test_each_export_line_is_parsed_once(spark):
    df = spark.createDataFrame([("f", 1, "a,b"), ("f", 2, "1,2")], "file_name string, line_number long, line string")
    headers = spark.createDataFrame(file_headers(df, 2).collect(), "header_file string, header_text string, header array<string>")
    for table in infer_column_types(df, 2, headers), typed_lines(df, [("a", "bigint"), ("b", "bigint")], headers):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_csv") == 1 and plan.count("array_position(") <= 2


def test_line_ends_and_number_texts_keep_their_meaning(spark):
    # Export lines made up for the test.
    lines = ["a,b,c\r", "1,+2,3\r\r", "4,5, 6", "7,8e1,9", "\r", "7,9,.", "x\ry,1,2"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_number long, line string")
    types = {r.column_name: r.data_type for r in infer_column_types(df, 3).collect()}
    assert types == {"a": "string", "b": "double", "c": "string"}
    typed = typed_lines(df, [(name, "string") for name in "abc"]).orderBy("line_number").collect()
    assert [tuple(r)[1:] for r in typed] == [
        (2, "1", "+2", "3"), (3, "4", "5", " 6"), (4, "7", "8e1", "9"), (6, "7", "9", "."), (7, "x\ry", "1", "2")
    ]


def test_typed_lines_follow_their_own_header(spark):
    # Export lines made up for the test: headers in another order, twice, short, without a name, and none at all.
    lines = [
        ("f", 1, "a,b"), ("f", 2, '"NA",""'), ("f", 3, "1,x"), ("f", 3, "1,x"), ("f", 4, "a,b"), ("f", 5, None),
        ("g", 1, "b,a"), ("g", 1, "b,a"), ("g", 2, "y,2"), ("h", 1, "a"), ("h", 2, "3,z"), ("i", 1, "a,"), ("i", 2, "4,w"),
        ("j", 2, "5,v"), (None, 1, "a,b"), (None, 2, "6,u"), ("f", None, "7,t"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    typed = typed_lines(df, [("a", "bigint"), ("b", "string")]).collect()
    assert sorted((r.file_name, r.line_number, r.a or 0, r.b or "") for r in typed) == [
        ("f", 2, 0, ""), ("f", 3, 1, "x"), ("f", 3, 1, "x"), ("g", 2, 2, "y"), ("g", 2, 2, "y"), ("i", 2, 4, "")
    ]
    got = {r.column_name: tuple(r)[1:] for r in infer_column_types(df, 2).collect()}
    assert got == {"a": (1, "bigint", 1), "b": (1, "string", 1), None: (2, "string", 0)}
