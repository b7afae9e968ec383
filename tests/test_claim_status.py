"""Claims' outcomes, line balances and inputs replaced together.  All rows written here are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.plans import audit, claim_status
from claimlens.session import new_database
from claimlens.sources.releases import publish_release, read_release
from test_audit_cases import LINE_SCHEMA, A, B


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_outcomes_agree_with_each_step(spark, folder):
    found = {r["ClaimID"]: r for r in claim_status.audit_claim_outcomes(spark, folder).collect()}
    steps = [("not eligible", audit.audit_eligible_lines, "ClaimID"), ("no overlap", audit.audit_overlap_pairs, "ClaimID"),
             ("mirror", audit.audit_resolve_mirrors, "ClaimID"), ("reported before", audit.audit_suppress_prior, "ClaimID"),
             ("below minimum", audit.audit_overpayment_totals, "CLAIM"), ("excluded", audit.audit_attach_program, "CLAIM")]
    left = {r[0] for r in spark.read.parquet(f"{folder}/claim_lines.parquet").select("ClaimID").distinct().collect()}
    assert set(found) == left
    for outcome, step, claim in steps:
        passed = {r[0] for r in step(spark, folder).select(claim).distinct().collect()}
        assert {c for c in left if found[c]["outcome"] == outcome} == left - passed
        left &= passed
    assert {c for c in found if found[c]["outcome"] == "reported"} == left
    reported = audit.audit_overpayments(spark, folder).collect()
    assert {r["CLAIM"]: r["ReferenceClaim"] for r in reported} == {c: found[c]["ReferenceClaim"] for c in left}


def test_failed_tests_are_those_that_no_line_passes(spark):
    lines = spark.createDataFrame([
        A(), B(), A(ClaimID="two", LineCOB=Decimal(1)), A(ClaimID="two", LineStatus="DENIED"),
        A(ClaimID="null", BillType=None, Claim_Sub=None)], LINE_SCHEMA)
    prior = spark.createDataFrame([], "ClaimID string, AlgorithmID bigint, IDDATE date")
    excluded = spark.createDataFrame([("B",)], "ClaimID string")
    for rows in (lines, lines.unionByName(lines)):
        found = claim_status.claim_outcomes(rows, prior, excluded, dt.date(2024, 12, 31)).collect()
        assert {r["ClaimID"]: (r["outcome"], r["failed_tests"], r["ReferenceClaim"]) for r in found} == {
            "A": ("mirror", None, "B"), "B": ("excluded", None, "A"), "two": ("not eligible", [], None),
            "null": ("not eligible", ["Claim_Sub", "BillType"], None)}


def test_adjustments_reach_their_line_or_are_kept_with_a_reason(spark):
    lines = spark.createDataFrame(
        [("c", 1, 10, "x"), ("c", 1, 10, "x"), ("c", 1, 5, "y"), ("c", 2, None, "x"), ("c", None, 7, "x")],
        "ClaimID string, Line_Seq bigint, LinePaid int, note string").withColumn("LinePaid", F.col("LinePaid").cast("decimal(38,9)"))
    day = dt.datetime(2027, 1, 5, 23)
    adjustments = spark.createDataFrame(
        [("c", "c-0001-a", -4, day), ("c", "c-1-b", -20, day + dt.timedelta(days=1)), ("c", "c-2-z", None, day),
         ("c", "c-3-z", -1, day), ("c", "d-1-z", -2, day), ("c", "c-1", -8, day), ("c", "c-99999999999999999999-z", -16, day),
         ("c", None, -32, day), (None, None, -64, day), ("C", "C-1-z", -128, day)],
        "ClaimID string, ClaimLineNumber string, LinePaidAmt int, received_at timestamp").withColumn(
        "LinePaidAmt", F.col("LinePaidAmt").cast("decimal(38,9)"))
    balances, unposted = claim_status.post_adjustments(lines, adjustments)
    assert {r["Line_Seq"]: tuple(r)[2:] for r in balances.collect()} == {
        1: (15, 2, -24, -9, dt.date(2027, 1, 6)), 2: (0, 1, 0, 0, dt.date(2027, 1, 5)), None: (7, 0, 0, 7, None)}
    assert {int(r["LinePaidAmt"]): r["reason"] for r in unposted.collect()} == {
        **dict.fromkeys((-1, -128), "no such line"), **dict.fromkeys((-2, -8, -16, -32, -64), "unreadable line number")}


def test_audits_see_one_set_of_inputs(spark, folder):
    found = claim_status.audit_inputs_refresh(spark, folder)
    seen = {name: sorted(map(tuple, found.where(F.col("audit") == name).drop("audit").collect()), key=str)
            for name in ("before", "during", "after")}
    now = audit.audit_overpayments(spark, folder).select("CLAIM", "OVPAMT", "ReferenceClaim", "ProgramName")
    assert seen["before"] == seen["during"]
    assert seen["after"] == sorted(map(tuple, now.collect()), key=str)


def test_a_failed_release_leaves_the_earlier_one(spark):
    database = new_database(spark, "releases")
    publish_release(spark, database, {"a": spark.range(3), "b": spark.range(4)})
    opened = read_release(spark, database)
    broken = spark.range(2).select(F.raise_error(F.lit("made-up failure")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        publish_release(spark, database, {"a": spark.range(9), "b": broken})
    assert {name: rows.count() for name, rows in read_release(spark, database).items()} == {"a": 3, "b": 4}
    assert len(spark.catalog.listTables(database)) == 3
    publish_release(spark, database, {"a": spark.range(5).withColumn("more", F.lit("x"))})
    assert {name: rows.count() for name, rows in read_release(spark, database).items()} == {"a": 5}
    assert opened["a"].count() == 3
