"""Id and time parsing, value repair, customer aggregates, RFM, encoders and scalers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sparkrisk.functions import event_time, id_number, prefixed_id_number
from sparkrisk.operators import cleaning, encoders
from sparkrisk.schema import TRANSACTION_SCHEMA


def test_id_number_lenient_and_strict(spark):
    df = spark.createDataFrame(
        [("CustomerId_5",), (" CustomerId_7 ",), ("customerid_5",), ("CustomerId_",), ("CustomerId_5a",), (None,),
         ("CustomerId_99999999999999999999999",)],
        "c string",
    )
    got = [r[0] for r in df.select(id_number("c", "CustomerId")).collect()]
    assert got == [5, 7, None, None, None, None, None]
    exact = [r[0] for r in df.select(prefixed_id_number("c", "CustomerId")).collect()]
    assert exact == [5, 7, None, None, None, None, None]
    with pytest.raises(Exception):
        df.select(id_number("c", "CustomerId", strict=True)).collect()


def test_event_time_forms_ignore_zone_suffix(spark):
    rows = [
        ("2023-03-01T10:00:00Z", dt.datetime(2023, 3, 1, 10)),
        ("2023-03-01 10:00:00", dt.datetime(2023, 3, 1, 10)),
        ("2024-01-01T10:00:00+03:00", dt.datetime(2024, 1, 1, 10)),
        (" 2023-03-01 ", dt.datetime(2023, 3, 1)),
        ("2023-02-30T10:00:00Z", None),
        ("unknown", None),
        ("", None),
        ("03/01/2023 10:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(event_time("t")).collect()]
        assert got == [r[1] for r in rows]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_checks_parse_each_text_once(spark, capsys):
    """Eight ids and the event time are matched once each, whatever reads the result."""
    raw = spark.createDataFrame([], TRANSACTION_SCHEMA)
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    cleaning.check_transactions(raw).explain(mode="simple")
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert capsys.readouterr().out.count("RLIKE") == 9


def test_date_parts_of_reference_fixture(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",)], "TransactionStartTime string")
    out = cleaning.date_features(df)
    assert out.columns == ["transaction_hour", "transaction_day", "transaction_month", "transaction_year"]
    assert tuple(out.first()) == (10, 1, 1, 2024)


def test_abs_value_checks_and_repair(spark):
    df = spark.createDataFrame(
        [("a", 6000.0, 6000), ("b", -1350.75, 1350), ("c", float("nan"), 1), ("d", None, 3), ("e", 5.0, None)],
        "TransactionId string, Amount double, Value long",
    )
    assert cleaning.check_abs_value(df).first()[0] is False
    assert cleaning.check_abs_value(df.limit(1)).first()[0] is True
    assert cleaning.check_abs_value(df.filter("false")).first()[0] is True
    bad = sorted(r[0] for r in cleaning.abs_value_mismatches(df).collect())
    assert bad == ["b", "c", "d", "e"]
    repaired = {r[0]: r[2] for r in cleaning.repair_value(df).collect()}
    assert repaired == {"a": 6000, "b": 1350, "c": None, "d": None, "e": 5}


def test_select_and_drop(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a long, b string, c double")
    assert cleaning.select_by_type(df, "numeric").columns == ["a", "c"]
    assert cleaning.select_by_type(df, "text").columns == ["b"]
    assert cleaning.drop_columns(df, ["b", "NoSuchColumn"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        cleaning.select_by_type(df, "dates")


def _rfm_table(spark):
    rows = [(1, 50, 9000), (2, 52, 9100), (3, 48, 8900), (30, 20, 3000), (31, 21, 3100), (29, 19, 2900),
            (88, 1, 50), (90, 2, -20), (89, 1, 10)]
    return spark.createDataFrame(
        [(i, r, f, float(m)) for i, (r, f, m) in enumerate(rows)],
        "CustomerId long, Recency long, Frequency long, Monetary double",
    )


def test_one_hot_and_label_encoding_reference_fixture(spark, scratch):
    df = spark.createDataFrame([("x", "cat"), ("y", "dog")], "A string, B string")
    oh = encoders.IndicatorEncoder(inputCols=["A"]).fit(df)
    le = encoders.TextRankEncoder(inputCol="B", outputCol="B_label").fit(df)
    out = le.transform(oh.transform(df))
    assert out.columns == ["A_x", "A_y", "B_label"]
    assert [tuple(r) for r in out.collect()] == [(1.0, 0.0, 0), (0.0, 1.0, 1)]
    unseen = spark.createDataFrame([("z", "cat"), (None, "cat")], "A string, B string")
    assert [(r.A_x, r.A_y) for r in oh.transform(unseen).collect()] == [(0.0, 0.0), (0.0, 0.0)]


def test_text_rank_orders_numbers_as_text_and_rejects_unseen(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (None,)], "p long")
    model = encoders.TextRankEncoder(inputCol="p", outputCol="code").fit(df)
    assert [r[0] for r in model.transform(df).collect()] == [0, 2, 1, None]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([(3,)], "p long")).collect()
    keep = encoders.TextRankEncoder(inputCol="p", outputCol="code", handleInvalid="keep").fit(df)
    assert keep.transform(spark.createDataFrame([(3,)], "p long")).first()[0] is None


def test_scalers_reference_fixture_and_edges(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "num long")
    z = [r[0] for r in encoders.MeanStdScaler(inputCols=["num"]).fit(df).transform(df).collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    mm = encoders.MinMaxScaler(inputCols=["num"]).fit(df)
    assert [r[0] for r in mm.transform(df).collect()] == [0.0, 0.5, 1.0]
    assert mm.transform(spark.createDataFrame([(5,)], "num long")).first()[0] == 2.0
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (None,), (float("nan"),)], "num double")
    for est in (encoders.MeanStdScaler(inputCols=["num"]), encoders.MinMaxScaler(inputCols=["num"])):
        assert [r[0] for r in est.fit(const).transform(const).collect()] == [0.0, 0.0, 0.0, None, None]


def test_ingest_quarantines_invalid_rows(spark, scratch):
    from sparkrisk.plans.features import ingest
    from sparkrisk.schema import TRANSACTION_SCHEMA

    base = ["TransactionId_1", "BatchId_1", "AccountId_1", "SubscriptionId_1", "CustomerId_1", "UGX", 256,
            "ProviderId_1", "ProductId_1", "airtime", "ChannelId_1", 10.5, 10, "2023-03-01T10:00:00Z", 2, 0]
    bad_id = list(base)
    bad_id[4] = "customerid_1"
    bad_time = list(base)
    bad_time[0], bad_time[13] = "TransactionId_2", "2023-02-30"
    nan_amount = list(base)
    nan_amount[0], nan_amount[11] = "TransactionId_3", float("nan")
    rows = [tuple(base), tuple(base), tuple(bad_id), tuple(bad_time), tuple(nan_amount)]
    cleaned = ingest(spark.createDataFrame(rows, TRANSACTION_SCHEMA), scratch)
    got = sorted(tuple(r)[:1] + (r["Amount"], r["Value"]) for r in cleaned.collect())
    assert got == [(1, 10.5, 10), (3, None, None)]
    quarantine = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted(tuple(r["failed_columns"]) for r in quarantine) == [("CustomerId",), ("TransactionStartTime",)]
    rerun = ingest(spark.createDataFrame(rows, TRANSACTION_SCHEMA), scratch)
    assert rerun.count() == 2


def test_csv_export_lines_parse_like_a_csv_reader(spark):
    import csv
    import io

    from sparkrisk.sources.csv_exports import parse_csv_exports
    from sparkrisk.schema import TRANSACTION_COLUMNS

    header = ",".join(TRANSACTION_COLUMNS)
    good = 'TransactionId_1,BatchId_1,AccountId_1,SubscriptionId_1,CustomerId_1,UGX,256,ProviderId_1,ProductId_1,"air, ""time""",ChannelId_1,NA,,2023-03-01T10:00:00Z,2,0\r'
    lines = [
        ("f", 1, header),
        ("f", 2, good),
        ("f", 3, ""),
        ("f", 4, header),
        ("f", 5, "a,b,c"),
        ("f", 6, good.replace(",256,", ",abc,")),
    ]
    out = parse_csv_exports(spark.createDataFrame(lines, "file_name string, line_number long, line string"))
    by_line = {r["line_number"]: r for r in out.collect()}
    assert set(by_line) == {2, 4, 5, 6}
    row = by_line[2]
    expected = next(csv.reader(io.StringIO(good.rstrip("\r"))))
    assert row["reason"] is None
    assert row["ProductCategory"] == expected[9] == 'air, "time"'
    assert row["Amount"] is None and row["Value"] is None and row["CountryCode"] == 256
    assert by_line[4]["reason"] == "repeated header"
    assert by_line[5]["reason"].startswith("field count")
    assert "CountryCode" in by_line[6]["reason"]


def test_csv_round_trip_is_exact(spark, scratch):
    from sparkrisk.sources.csv_files import read_csv, write_csv

    df = spark.createDataFrame(
        [(1, 0.1 + 0.2, 'a"b, c'), (2, -1e-300, None), (3, 123456789.123456789, "")],
        "k long, x double, s string",
    )
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    got = sorted((r[0], r[1], r[2]) for r in back.collect())
    assert [g[:2] for g in got] == sorted((r[0], r[1]) for r in df.collect())
    assert got[0][2] == 'a"b, c'
    assert not any(math.isnan(g[1]) for g in got)


def test_text_ranks_of_many_values_survive_save_and_load(spark, scratch):
    df = spark.range(12000).selectExpr("id as p")
    fitted = encoders.TextRankEncoder(inputCol="p", outputCol="code").fit(df)
    fitted.write().overwrite().save(f"{scratch}/ranks")
    model = encoders.TextRankEncoderModel.load(f"{scratch}/ranks")
    codes = {r.id: r.code for r in model.transform(df.withColumn("id", F.col("p"))).collect()}
    assert [codes[i] for i in sorted(range(12000), key=str)] == list(range(12000))
