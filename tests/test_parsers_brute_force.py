"""CSV export parsing and request validation checked against plain-Python readers."""

import csv
import io
import os
import json
import math
import re

import pytest
from sparkrisk.schema import RECORD_FIELDS, TRANSACTION_COLUMNS
from sparkrisk.sources.csv_exports import parse_csv_exports
from sparkrisk.sources.tables import read_table

NUMERIC = {"CountryCode": int, "Value": int, "PricingStrategy": int, "FraudResult": int, "Amount": float}


def _expected_csv_rows(lines):
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    good, bad = {}, set()
    for f, rows in by_file.items():
        rows.sort()
        header_text = dict(rows).get(1, "").rstrip("\r")
        header = next(csv.reader(io.StringIO(header_text)))
        for n, line in rows:
            text = line[:-1] if line.endswith("\r") else line
            if n == 1 or text.strip() == "":
                continue
            fields = next(csv.reader(io.StringIO(text)), [])
            if text == header_text or len(fields) != len(header):
                bad.add((f, n))
                continue
            row, ok = {}, True
            for name in TRANSACTION_COLUMNS:
                cell = fields[header.index(name)]
                if cell in ("", "NA"):
                    row[name] = None
                elif name in NUMERIC:
                    try:
                        row[name] = NUMERIC[name](cell.strip())
                    except ValueError:
                        ok = False
                else:
                    row[name] = cell
            if ok:
                good[(f, n)] = row
            else:
                bad.add((f, n))
    return good, bad


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_exports_parse_like_python_csv(spark, folder):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    lines = read_table(spark, tables_dir, "csv_exports")
    good, bad = _expected_csv_rows([tuple(r) for r in lines.collect()])
    parsed = parse_csv_exports(lines).collect()
    got_good = {(r.file_name, r.line_number): r for r in parsed if r.reason is None}
    got_bad = {(r.file_name, r.line_number) for r in parsed if r.reason is not None}
    assert got_bad == bad
    assert set(got_good) == set(good)
    for k, want in good.items():
        row = got_good[k]
        for name, value in want.items():
            got = row[name]
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(got)
            else:
                assert got == value, (k, name, got, value)


_NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _reasons(body):
    try:
        record = json.loads(body.strip())
    except ValueError:
        return ["invalid_json"]
    if not isinstance(record, dict):
        return ["invalid_json"]
    failing = []
    for name, kind in RECORD_FIELDS:
        value = record.get(name)
        if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
            failing.append(name)
            continue
        text = value if isinstance(value, str) else json.dumps(value)
        if not _NUMBER.match(text):
            failing.append(name)
        elif kind == "bigint":
            from decimal import Decimal

            number = Decimal(text.strip())
            if number != number.to_integral_value() or abs(number) >= 2**63:
                failing.append(name)
    return failing


@pytest.mark.parametrize("folder", FOLDERS)
def test_spark_csv_reader_agrees_with_line_parser(spark, folder):
    from sparkrisk.plans.features import load_csv_exports, read_csv_exports

    tables_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    a = read_csv_exports(spark, tables_dir).select(*TRANSACTION_COLUMNS)
    b = load_csv_exports(spark, tables_dir).select(*TRANSACTION_COLUMNS)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
