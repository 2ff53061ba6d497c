"""Inputs that are rare in real deliveries but must not be lost, misread or mistaken.

All lines and request bodies are made up or deliberately corrupted for the tests.
"""

import json

import pytest

from sparkrisk.schema import RECORD_FIELDS, TRANSACTION_COLUMNS
from sparkrisk.sources.csv_exports import parse_csv_exports
from sparkrisk.sources.csv_files import read_csv, write_csv
from sparkrisk.sources.tables import read_if_present, read_transactions
from sparkrisk.streaming import ingest as ingest_stream


def _line(**cells):
    return ",".join(cells.get(name, "1") for name in TRANSACTION_COLUMNS)


def _parsed(spark, *lines):
    rows = [("f", i + 1, line) for i, line in enumerate([",".join(TRANSACTION_COLUMNS), *lines])]
    parsed = parse_csv_exports(spark.createDataFrame(rows, "file_name string, line_number bigint, line string"))
    return parsed.orderBy("line_number").collect()


def test_long_quoted_cell(spark):
    text = 'a,"b' * 12_500
    quoted = '"' + text.replace('"', '""') + '"'
    (row,) = _parsed(spark, _line(ProductCategory=quoted))
    assert row.reason is None and row.ProductCategory == text


def test_empty_first_cell(spark):
    (row,) = _parsed(spark, _line(**{TRANSACTION_COLUMNS[0]: "", TRANSACTION_COLUMNS[1]: "second"}))
    assert row.reason is None and row[TRANSACTION_COLUMNS[0]] is None and row[TRANSACTION_COLUMNS[1]] == "second"


def test_line_of_very_many_fields(spark):
    much, row = _parsed(spark, "," * 50_000, _line(Amount="2"))
    assert much.reason.startswith("field count") and row.reason is None and row.Amount == 2


@pytest.mark.parametrize("amount,value", [("10d", None), ("0x1p3", None), ("1.5e1", 15.0), ("-2.50", -2.5)])
def test_number_text(spark, amount, value):
    (row,) = _parsed(spark, _line(Amount=amount))
    assert row.Amount == value and (row.reason is None) == (value is not None)


def _record(**fields):
    return {name: 1 for name, _ in RECORD_FIELDS} | fields


def test_csv_text_keeps_white_space_and_headers_are_checked(spark, scratch):
    df = spark.createDataFrame([(" a ", 'b"c'), ("\td", "e,f")], "x string, y string")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{scratch}/csv", df.select("y", "x").schema).collect()


def test_only_a_missing_path_counts_as_no_table(spark, scratch):
    assert read_if_present(spark, f"{scratch}/nothing") is None
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, f"{scratch}/broken.parquet")


def test_stream_drops_copies_many_batches_later(spark, small_tables_dir, scratch):
    raw = read_transactions(spark, small_tables_dir).limit(300)
    raw.write.parquet(f"{scratch}/landing/a")
    first = ingest_stream.ingest_stream(spark, f"{scratch}/landing/*", f"{scratch}/out").count()
    for name in "bcd":
        raw.write.parquet(f"{scratch}/landing/{name}")
        assert ingest_stream.ingest_stream(spark, f"{scratch}/landing/*", f"{scratch}/out").count() == first
