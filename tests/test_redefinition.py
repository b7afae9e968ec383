"""Stored tables under changed definitions, strict loads, and views that follow their tables.  Rows are made up for the tests."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from claimlens.functions.types import SpecError
from claimlens.plans import tables, tables_sql
from claimlens.session import new_database
from claimlens.sources import declared as D
from claimlens.sources.strict import load_strict, set_aside_table

from oracle import duck, duck_rows, spark_rows

PART = {"name": "part", "type": "RECORD", "mode": "REPEATED", "fields": [
    {"name": "code", "type": "STRING"}, {"name": "more", "type": "RECORD", "fields": [{"name": "n", "type": "INTEGER"}]}]}
FIELDS = [{"name": "k", "type": "INTEGER", "mode": "REQUIRED"}, PART]
ROWS = "k long, part array<struct<code: string, more: struct<n: long>>>"


def rows(spark):
    return spark.createDataFrame([(n, [None, [], None, [("a", (n,)), None, ("b", None), (None, (None,))]][n % 4]) for n in range(200)], ROWS)


def changed(part):
    return {"schema": [FIELDS[0], part]}


def nested(*fields):
    return changed(dict(PART, fields=list(fields)))


@pytest.mark.parametrize("query, sql", [
    ("claim_records_redefine", "REDEFINED_CLAIM_RECORDS_SQL"), ("claim_records_load_strict", "BROKEN_CLAIM_RECORDS_SQL"),
    ("table_evolve_with_views", "VIEWS_AFTER_EVOLUTION_SQL")])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_queries(spark, data_dir, query, sql, size):
    folder = os.path.join(data_dir, size)
    if os.path.isdir(folder):
        assert spark_rows(getattr(tables, query)(spark, folder)) == duck_rows(duck(folder), getattr(tables_sql, sql))


def test_fields_inside_lists_and_a_new_order(spark):
    name = f"{new_database(spark, 't')}.r"
    D.write_table(spark, rows(spark), name, {"schema": FIELDS, "labels": {"area": "audit"}, "description": "parts"})
    code, more = PART["fields"]
    new = nested(code, dict(more, fields=[*more["fields"], {"name": "m", "type": "DATE"}]), {"name": "last", "type": "STRING"})
    new["clustering"] = ["k"]
    assert D.evolve_table(spark, name, new) == ["part.more.m", "part.last"]
    found = {r["k"]: r["part"] for r in spark.table(name).collect()}
    assert found[0] is None and found[1] == [] and len(found) == 200
    assert [x and x.asDict(True) for x in found[3]] == [
        {"code": "a", "more": {"n": 3, "m": None}, "last": None}, None, {"code": "b", "more": None, "last": None},
        {"code": None, "more": {"n": None, "m": None}, "last": None}]
    assert D.table_properties(spark, name)["area"] == "audit" and spark.catalog.getTable(name).description == "parts"

    def files():
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1]
        return sorted(glob.glob(os.path.join(location.removeprefix("file:"), "*.parquet")))
    keys = sorted(pq.read_table(f, columns=["k"]).column(0).to_pylist() for f in files())
    assert [k for file in keys for k in file] == list(range(200))
    before = files()
    assert D.evolve_table(spark, name, new) == [] and files() == before
    D.write_table(spark, rows(spark), name, new, mode="append")
    assert spark.table(name).where("k = 3").count() == 2


@pytest.mark.parametrize("spec", [
    nested(PART["fields"][0]), nested(dict(PART["fields"][0], type="INTEGER"), PART["fields"][1]),
    nested(*PART["fields"], {"name": "must", "type": "STRING", "mode": "REQUIRED"}), changed(dict(PART, mode="NULLABLE"))])
def test_unsafe_nested_changes_are_refused(spark, spec):
    name = f"{new_database(spark, 't')}.r"
    D.write_table(spark, rows(spark), name, {"schema": FIELDS})
    before = spark.table(name).schema
    with pytest.raises(SpecError):
        D.evolve_table(spark, name, dict(spec, clustering=["k"], description="new"))
    assert spark.table(name).schema == before and spark.table(name).count() == 200
    assert spark.catalog.getTable(name).description is None


def test_strict_load_splits_the_rows(spark):
    spec = nested(dict(PART["fields"][0], mode="REQUIRED"),
                  dict(PART["fields"][1], fields=[{"name": "n", "type": "INTEGER", "mode": "REQUIRED"}]))
    name = f"{new_database(spark, 't')}.r"
    for _ in range(2):
        found = load_strict(spark, rows(spark).selectExpr("*", "concat('row ', k) AS own"), name, spec, "k", ["own"]).collect()
        assert sorted(map(tuple, found)) == [(k, path, 1) for k in range(3, 200, 4) for path in ("part.code", "part.more.n")]
        assert {r["k"] for r in spark.table(name).collect()} == {k for k in range(200) if k % 4 != 3}
        assert {(r["k"], r["own"]) for r in spark.table(set_aside_table(name)).collect()} == {(k, f"row {k}") for k in range(3, 200, 4)}
    with pytest.raises(Exception, match="REQUIRED field part"):
        D.write_table(spark, rows(spark), name, spec)


def test_refused_change_leaves_views(spark):
    database = new_database(spark, "t")
    D.write_table(spark, rows(spark), f"{database}.r", {"schema": FIELDS})
    D.publish_view(spark, f"{database}.v", "SELECT * FROM r", {"a": "b"}, "all", database)
    with pytest.raises(SpecError):
        D.evolve_table(spark, f"{database}.r", {"schema": FIELDS[:1]})
    assert spark.table(f"{database}.v").columns == ["k", "part"]
    D.evolve_table(spark, f"{database}.r", {"schema": [*FIELDS, {"name": "new", "type": "DATE"}]})
    assert spark.table(f"{database}.v").columns == ["k", "part", "new"]
