"""Documents with undeclared fields.  All documents written here are made up."""

import json
import os

import pytest
from decimal import Decimal

from claimlens.operators.json_records import normalize_records, record_values, typed_records
from claimlens.operators.schema_infer import merged_fields
from claimlens.plans import routines
from claimlens.plans.tables import json_land_inferred
from claimlens.session import new_database
from oracle import duck, duck_rows, spark_rows


def plain(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        return value
    text = format(Decimal(str(value)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def leaves(value, path, place, keyed):
    """Plain recursion over a parsed document; ``keyed`` are the paths of objects with only digit keys."""
    if value is None:
        return
    if isinstance(value, list):
        for k, item in enumerate(value, 1):
            yield from leaves(item, path, (*place, k), keyed)
    elif path in keyed:
        for k, (key, item) in enumerate(sorted(value.items(), key=lambda e: int(e[0])), 1):
            yield f"{path}.key", (*place, k), key
            yield from leaves(item, f"{path}.value", (*place, k), keyed)
    elif isinstance(value, dict):
        for name, item in value.items():
            yield from leaves(item, f"{path}.{name}" if path else name, place, keyed)
    else:
        yield path, place, plain(value)


def landed(spark, bodies, tmp_path):
    docs = spark.createDataFrame([(k, json.dumps(b)) for k, b in enumerate(bodies)], "record_id bigint, body string")
    fields = merged_fields(docs)
    typed_records(docs, fields, keep=["record_id"]).write.parquet(str(tmp_path / "landed"))
    rows = record_values(spark.read.parquet(str(tmp_path / "landed")), fields, ["record_id"]).collect()
    return sorted((r["record_id"], r["path"], tuple(r["place"]), r["value"]) for r in rows)


def test_claim_documents_keep_every_value(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    keyed = {"diagnoses", "lines.modifiers", "adjudication.codes"}
    expected = sorted((r["record_id"], *leaf) for r in spark.read.parquet(f"{folder}/claim_json.parquet").collect()
                      for leaf in leaves(json.loads(r["body"]), "", (), keyed))
    found = sorted((r["record_id"], r["path"], tuple(r["place"]), r["value"]) for r in json_land_inferred(spark, folder).collect())
    assert found == expected


def test_odd_names_and_shapes(spark, tmp_path):
    bodies = [{"record_id": 7, "Total": 812.0, "total": "812.0", "a b,c": {'q"u?': 1e3, "": [None, True]}},
              {"keyed": {"10": {"x": 1}, "9": {"x": 2.5}}, "empty": [], "none": None, "rows": [[1, 2], [], [3]]},
              {"keyed": {}, "Total": "n", "rows": None, "long": 12345678901234567890, "once": "only here"},
              {"mixed": 0.0000001}, {"mixed": "text"}, {"mixed": 1e25}, {}]
    expected = sorted((k, *leaf) for k, b in enumerate(bodies) for leaf in leaves(b, "", (), {"keyed"}))
    assert landed(spark, bodies, tmp_path) == expected


def test_columns_are_typed(spark):
    docs = spark.createDataFrame([('{"n": 1, "m": {"2": "b", "1": "a"}, "f": 1.5, "g": 9007199254740993}',),
                                  ('{"n": null, "f": 2.25, "g": 0.5}',)], "body string")
    rows = normalize_records(docs)
    assert dict(rows.dtypes) == {"f": "double", "g": "decimal(21,1)", "m": "array<struct<key:string,value:string>>", "n": "bigint"}
    assert {str(r["g"]) for r in rows.collect()} == {"9007199254740993.0", "0.5"}
    assert [tuple(e) for e in rows.first()["m"]] == [("1", "a"), ("2", "b")]


def test_script_equals_one_statement(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = spark_rows(routines.routine_price_outliers(spark, folder))
    assert found and found == duck_rows(duck(folder), routines.PRICE_OUTLIERS_SQL)


@pytest.mark.parametrize("change", [{"factor": 0}, {"to_day": "2024-01-01"}, {"factor": None}, {"from_day": None}])
def test_script_refuses_bad_arguments(spark, data_dir, change):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "claim_lines.parquet"))
    given = {"from_day": "2025-01-01", "to_day": "2026-01-01", "factor": 3, **change}
    database = new_database(spark, "scripts")
    with pytest.raises(routines.SqlRunError, match="to_day must be after"):
        routines.run_script(spark, routines.PRICE_OUTLIERS, database, {"claim_lines": lines}, **given)
    assert not spark.catalog.listTables(database)
    with pytest.raises(routines.SqlRunError, match="missing"):
        routines.run_script(spark, routines.PRICE_OUTLIERS, database, {"claim_lines": lines}, factor=3)
