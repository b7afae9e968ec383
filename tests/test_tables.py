"""Declared tables: metadata, REQUIRED checks, layout, expiry, evolution and views.
Rows are made up for the tests."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlens.functions.types import SpecError
from claimlens.session import new_database
from claimlens.sources import declared as D

UTC = dt.timezone.utc
FIELDS = [
    {"name": "Uuid", "type": "STRING", "mode": "REQUIRED", "description": "run identifier"},
    {"name": "StartTimeUTC", "type": "TIMESTAMP", "mode": "REQUIRED"},
    {"name": "ID", "type": "INTEGER", "description": "batch number"},
]


def runs(spark, n=40, null_uuid=False):
    rows = [(None if null_uuid and i == 3 else f"u{i:03d}", i % 7,
             dt.datetime(2026, 9, 20, tzinfo=UTC) + dt.timedelta(days=i % 20)) for i in range(n)]
    return spark.createDataFrame(rows, "Uuid string, ID bigint, StartTimeUTC timestamp")


def local(path):
    return path.removeprefix("file:")


def test_declared_metadata(spark):
    db = new_database(spark, "t")
    spec = {"schema": FIELDS, "labels": {"area": "audit"}, "description": "runs"}
    D.write_table(spark, runs(spark), f"{db}.r", spec)
    table = spark.table(f"{db}.r")
    assert table.columns == ["Uuid", "StartTimeUTC", "ID"]
    assert table.schema["Uuid"].metadata.get("comment") == "run identifier"
    assert D.table_properties(spark, f"{db}.r")["area"] == "audit"
    assert spark.catalog.getTable(f"{db}.r").description == "runs"


def test_required_null_fails_and_keeps_table(spark):
    db = new_database(spark, "t")
    spec = {"schema": FIELDS}
    D.write_table(spark, runs(spark), f"{db}.r", spec)
    with pytest.raises(Exception):
        D.write_table(spark, runs(spark, null_uuid=True), f"{db}.r", spec)
    assert spark.table(f"{db}.r").count() == 40


def test_clustered_files_sorted_and_disjoint(spark):
    db = new_database(spark, "t")
    D.write_table(spark, runs(spark, 400), f"{db}.r", {"schema": FIELDS, "clustering": ["Uuid"]})
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.r").where("col_name = 'Location'").first()[1]
    ranges = []
    for path in glob.glob(os.path.join(local(location), "*.parquet")):
        ids = pq.read_table(path, columns=["Uuid"]).column(0).to_pylist()
        assert ids == sorted(ids)
        if ids:
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_expiry_drops_old_days(spark):
    db = new_database(spark, "t")
    spec = {"schema": FIELDS, "partition": {"type": "time", "definition": {
        "type": "DAY", "field": "StartTimeUTC", "expirationMs": str(10 * 86_400_000)}}}
    D.write_table(spark, runs(spark), f"{db}.r", spec)
    gone = D.expire_partitions(spark, f"{db}.r", dt.datetime(2026, 10, 5, tzinfo=UTC),
                               10 * 86_400_000)
    assert sorted(gone) == [dt.date(2026, 9, 20) + dt.timedelta(days=i) for i in range(5)]
    left = spark.table(f"{db}.r").agg(F.min("StartTimeUTC")).first()[0]
    assert left.date() >= dt.date(2026, 9, 25)


def test_evolution_adds_and_refuses(spark):
    db = new_database(spark, "t")
    D.write_table(spark, runs(spark), f"{db}.r", {"schema": FIELDS})
    host = {"name": "Host", "type": "RECORD", "fields": [{"name": "name", "type": "STRING"}]}
    assert D.evolve_table(spark, f"{db}.r", {"schema": FIELDS + [host],
                                             "description": "v2"}) == ["Host"]
    assert spark.table(f"{db}.r").where("Host IS NULL").count() == 40
    with pytest.raises(SpecError):
        D.evolve_table(spark, f"{db}.r", {"schema": FIELDS[:2]})
    with pytest.raises(SpecError):
        D.evolve_table(spark, f"{db}.r", {"schema": FIELDS + [host, {
            "name": "Must", "type": "STRING", "mode": "REQUIRED"}]})
    changed = [dict(f, type="STRING") if f["name"] == "ID" else f for f in FIELDS]
    with pytest.raises(SpecError):
        D.evolve_table(spark, f"{db}.r", {"schema": changed + [host]})


def test_range_buckets(spark):
    df = spark.createDataFrame([(1,), (10,), (11,), (99999,), (100000,), (0,), (None,)], "ID bigint")
    kind, start = D.range_bucket(F.col("ID"), 1, 100000, 10)
    got = [(r[0], r[1]) for r in df.select(kind, start).collect()]
    assert got == [("range", 1), ("range", 1), ("range", 11), ("range", 99991),
                   ("out_of_range", None), ("out_of_range", None), ("null", None)]


def test_view_republish_keeps_metadata(spark):
    db = new_database(spark, "t")
    runs(spark).write.saveAsTable(f"{db}.r")
    D.publish_view(spark, f"{db}.v", "SELECT Uuid FROM r", {"rule": "1490"}, "the view", db)
    D.publish_view(spark, f"{db}.v", "SELECT Uuid, ID FROM r", database=db)
    assert spark.table(f"{db}.v").columns == ["Uuid", "ID"]
    assert D.table_properties(spark, f"{db}.v")["rule"] == "1490"
    assert spark.catalog.getTable(f"{db}.v").description == "the view"


def test_replace_never_appends(spark):
    db = new_database(spark, "t")
    for _ in range(3):
        D.replace_table(spark, runs(spark), f"{db}.r", ["ID"])
    assert spark.table(f"{db}.r").count() == 40


def test_month_partitions(spark):
    db = new_database(spark, "t")
    spec = {"schema": FIELDS, "partition": {"type": "time", "definition": {
        "type": "MONTH", "field": "StartTimeUTC"}}}
    D.write_table(spark, runs(spark), f"{db}.r", spec)
    months = sorted(r[0] for r in spark.table(f"{db}.r").select(D.PARTITION_DAY).distinct().collect())
    assert months == [dt.date(2026, 9, 1), dt.date(2026, 10, 1)]
