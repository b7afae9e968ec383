"""Nested claim documents: digit-keyed objects, amounts and schema inference.
The documents are made up for the tests."""

import json

from claimlens.functions import records
from claimlens.operators.schema_infer import infer_fields

DOCS = [
    (1, json.dumps({"claim": "C1", "member": None, "diagnoses": {"2": "B", "10": "C", "1": "A"},
                    "lines": [{"seq": 1, "rev": "0450", "hcpc": "H1", "paid": 12.5,
                               "modifiers": {"1": "25", "2": "59"}},
                              {"seq": 2, "rev": "0300", "hcpc": None, "paid": "7",
                               "modifiers": {}}],
                    "tags": [], "notes": None})),
    (2, json.dumps({"claim": "C2", "member": {"id": "M", "plan": "PP", "dob": "1950-01-02"},
                    "diagnoses": {}, "lines": [], "tags": ["x"], "notes": "text",
                    "adjudication": {"status": "PAID", "codes": {"1": "CO45"}}})),
    (3, json.dumps({"claim": "C3", "lines": [{"seq": 1, "paid": "n/a", "modifiers": {"3": "TC"}}]})),
]


def docs(spark):
    return spark.createDataFrame(DOCS, "record_id bigint, body string")


def test_digit_keyed_objects_become_ordered_entries(spark):
    rows = {r.record_id: r for r in records.map_entries_of(docs(spark)).collect()}
    assert [(e.key, e.value) for e in rows[1].diagnoses] == [("1", "A"), ("2", "B"), ("10", "C")]
    assert rows[2].diagnoses == [] and rows[3].diagnoses is None
    assert [(e.key, e.value) for e in rows[2].adjudication_codes] == [("1", "CO45")]
    assert rows[1].adjudication_codes is None


def test_lines_normalised_in_order(spark):
    rows = {r.record_id: r for r in records.normalized_lines_of(docs(spark)).collect()}
    first = rows[1].lines
    assert [l.seq for l in first] == [1, 2]
    assert first[0].paid == 12.5 and first[1].paid == 7.0
    assert [(m.key, m.value) for m in first[0].modifiers] == [("1", "25"), ("2", "59")]
    assert first[1].modifiers == [] and rows[2].lines == []
    assert rows[3].lines[0].paid is None


def test_flat_lines(spark):
    rows = sorted(records.claim_lines_of(docs(spark)).collect(), key=lambda r: (r[0], r[2]))
    assert [(r.record_id, r.Line_Seq, r.MODIFIER_CD, r.MODIFIER_CD3) for r in rows] == \
        [(1, 1, "25", None), (1, 2, None, None), (3, 1, None, "TC")]


def test_inferred_fields(spark):
    got = {r.path: (r.type, r.mode) for r in infer_fields(docs(spark)).collect()}
    assert got["member"] == ("RECORD", "NULLABLE")
    assert got["member.dob"] == ("STRING", "NULLABLE")
    assert got["diagnoses"] == ("RECORD", "REPEATED")
    assert got["diagnoses.key"] == ("STRING", "NULLABLE")
    assert got["lines"] == ("RECORD", "REPEATED")
    assert got["lines.seq"] == ("INTEGER", "NULLABLE")
    assert got["lines.paid"] == ("STRING", "NULLABLE")
    assert got["lines.modifiers"] == ("RECORD", "REPEATED")
    assert got["tags"] == ("STRING", "REPEATED")
    assert got["notes"] == ("STRING", "NULLABLE")
    assert "diagnoses.1" not in got


def test_integer_and_float_merge(spark):
    df = spark.createDataFrame([(1, '{"a": 1, "e": []}'), (2, '{"a": 2.5, "e": []}')],
                               "record_id bigint, body string")
    got = {r.path: (r.type, r.mode) for r in infer_fields(df).collect()}
    assert got["a"] == ("FLOAT", "NULLABLE") and got["e"] == ("RECORD", "REPEATED")
