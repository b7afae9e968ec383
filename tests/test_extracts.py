"""Typed extract loading against a plain-Python reading of the same lines.
All extract lines are made up for the tests, including the malformed ones."""

import csv
import datetime as dt
import io
import os
from decimal import Decimal, InvalidOperation

import pytest

from claimlens.plans import bundle

SPEC = {"schema": {"ClaimID": "STRING", "Paid": "DATE", "Amount": "NUMERIC", "Code": "STRING"},
        "csv": {"sep": ";", "header": True, "null_value": "NULL", "date_format": "yyyyMMdd"}}

FILES = {
    "good.csv": ["ClaimID;Paid;Amount;Code", "C1;20240101;-1.5;A 1", 'C2;20240102;2;"X;Y"',
                 "C3;NULL;3.25;  spaced  "],
    "crlf.csv": ["ClaimID;Paid;Amount;Code\r", "C4;20240103;4;Z\r"],
    "short.csv": ["ClaimID;Paid;Amount;Code", "C5;20240104;5;Q", "C6;20240105;6"],
    "baddate.csv": ["ClaimID;Paid;Amount;Code", "C7;2024-13-45;7;Q"],
    "badamount.csv": ["ClaimID;Paid;Amount;Code", "C8;20240106;N/A;Q"],
    "header_only.csv": ["ClaimID;Paid;Amount;Code"],
}


def expected_rows():
    rows = []
    for name, lines in FILES.items():
        parsed, ok = [], True
        for text in lines[1:]:
            fields = next(csv.reader(io.StringIO(text.removesuffix("\r")), delimiter=";"))
            if len(fields) != 4:
                ok = False
                break
            claim, paid, amount, code = [None if f in ("", "NULL") else f for f in fields]
            try:
                paid = dt.datetime.strptime(paid, "%Y%m%d").date() if paid else None
                amount = Decimal(amount) if amount else None
            except (ValueError, InvalidOperation):
                ok = False
                break
            parsed.append((claim, paid, amount, code))
        if ok:
            rows += parsed
    return sorted(rows, key=repr)


def lines_df(spark):
    rows = [(name, "adjustments", i + 1, text) for name, lines in FILES.items()
            for i, text in enumerate(lines)]
    rows.append(("good.csv", "adjustments", 2, FILES["good.csv"][1]))  # a copy of a line
    return spark.createDataFrame(rows, "file_name string, table_name string, line_no bigint, line string")


def test_load_many_skips_files_without_spec(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    status = {r.file_name: r.status for r in bundle.csv_load_many(spark, folder).collect()}
    assert status["extracts/readme_notes.csv"] == "skipped"
    assert "rejected" in status.values() and "loaded" in status.values()


def test_typed_load_matches_verdicts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = bundle.csv_load_typed(spark, folder).count()
    loaded = sum(r.rows_loaded for r in bundle.csv_load_many(spark, folder).collect()
                 if r.table_name == "adjustments")
    assert rows == loaded > 0


@pytest.fixture()
def tiny(spark):
    return lines_df(spark)


def test_failed_load_keeps_old_table(spark, tiny):
    from claimlens.session import new_database
    from claimlens.sources import declared as D

    db = new_database(spark, "t")
    D.replace_table(spark, spark.createDataFrame([(1,)], "x int"), f"{db}.t")
    bad = spark.createDataFrame([(None,)], "x int")
    bad = D.require_not_null(bad, ["x"], "t")
    with pytest.raises(Exception):
        D.replace_table(spark, bad, f"{db}.t")
    assert [r.x for r in spark.table(f"{db}.t").collect()] == [1]
