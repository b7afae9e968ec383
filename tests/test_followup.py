"""Letters, recoveries, missed runs and hospital stays.  All rows written here are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.plans import followup
from claimlens.plans.analytics import inpatient_stays, member_inpatient_stays
from claimlens.operators import audit as A_
from claimlens.plans.audit import audit_overpayments, find_overpayments
from claimlens.session import new_database
from test_audit_cases import LINE_SCHEMA, A, B

SPEC = {"schema": {"ClaimID": "STRING", "LinePaidAmt": "NUMERIC"}, "csv": {"sep": ";", "header": True}}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_recoveries_count_resends_once_and_only_after_the_run(spark):
    day = dt.date(2026, 12, 31)
    findings = spark.createDataFrame(
        [(c, day, Decimal(50), "R") for c in ("full", "part", "back", "early", "none")],
        "CLAIM string, IDDATE date, OVPAMT decimal(38,9), ReferenceClaim string")
    files = {"a": (dt.datetime(2027, 1, 5, 12), ["full;-30", "full;-20", "part;-10", "back;5"]),
             "b": (dt.datetime(2027, 2, 5, 12), ["part;-10", "part;-15", "full;"]),
             "c": (dt.datetime(2026, 12, 31, 12), ["early;-50"]),
             "d": (dt.datetime(2027, 3, 5, 12), ["early;-50", "none;N/A"])}
    lines = spark.createDataFrame(
        [(name, at, k, text) for name, (at, texts) in files.items() for k, text in enumerate(["ClaimID;LinePaidAmt", *texts], 1)],
        "file_name string, received_at timestamp, line_no bigint, line string")
    rows = followup.match_recoveries(findings, followup.received_adjustments(lines, SPEC)).collect()
    assert {r["CLAIM"]: (r["adjustments"], int(r["recovered"]), r["outcome"]) for r in rows} == {
        "full": (3, 50, "full"), "part": (2, 25, "partial"), "back": (1, -5, "none"),
        "early": (0, 0, "none"), "none": (0, 0, "none")}
    assert {r["CLAIM"]: r["last_received"] for r in rows}["part"] == dt.date(2027, 2, 5)


def test_every_finding_is_in_one_letter(spark, folder):
    findings = {r["CLAIM"]: r for r in audit_overpayments(spark, folder).collect()}
    letters = followup.provider_letters(spark, folder).collect()
    assert sorted(x["CLAIM"] for r in letters for x in r["items"]) == sorted(findings)
    for r in letters:
        assert str(r["overpaid"]) in r["letter"] and r["claims"] == len(r["items"])
        assert r["letter"].split("\n")[1:] == [findings[x["CLAIM"]]["LETTERCOMMENT"] for x in r["items"]]


def test_detailed_comment_names_claims_and_statuses(spark, folder):
    for r in followup.audit_detailed_comments(spark, folder).collect():
        at = 0
        for name in ("CLAIM", "DischargeStatus", "ReferenceClaim", "ref_DischargeStatus"):
            at = r["INTERNALCOMMENT"].index(r[name] or "", at) + len(r[name] or "")


def test_backfill_reports_a_claim_once_and_goes_on_after_a_stop(spark):
    lines = spark.createDataFrame([A(), B(), A(ClaimID="a2", MemberID="M2"), B(ClaimID="a3", MemberID="M2")], LINE_SCHEMA)
    prior = spark.createDataFrame([], "ClaimID string, AlgorithmID bigint, IDDATE date")
    excluded = spark.createDataFrame([("B", None)], "ClaimID string, ListedDate date")
    dates = [dt.date(2024, 5, 31), dt.date(2024, 6, 30), dt.date(2024, 7, 31)]
    table = f"{new_database(spark, 'backfill_test')}.findings"
    followup.backfill_runs(spark, lines, prior, excluded, dates[:2], table)
    for _ in range(2):
        rows = followup.backfill_runs(spark, lines, prior, excluded, dates, table).collect()
        # an id with a lower-case letter is not suppressed and returns
        assert sorted((r["CLAIM"], r["IDDATE"]) for r in rows) == [("B", dates[1]), ("a3", dates[1]), ("a3", dates[2])]


def test_backfill_matches_lines_once_and_equals_single_runs(spark, monkeypatch):
    days = [dt.date(2024, month, 28) for month in (5, 6, 7)]
    lines = spark.createDataFrame(
        [A(PaidDate=days[0]), B(PaidDate=days[1]), A(ClaimID="C", PaidDate=days[2]), B(ClaimID="D", PaidDate=None),
         A(ClaimID="C", PaidDate=days[1], Line_Seq=2, ProgramName="PP"), B(ClaimID="E", MemberID="M2", PaidDate=days[0]),
         A(ClaimID="F", MemberID="M2", PaidDate=days[0] - dt.timedelta(2000))], LINE_SCHEMA)
    prior = spark.createDataFrame([("x", 1490, days[0])], "ClaimID string, AlgorithmID bigint, IDDATE date")
    excluded = spark.createDataFrame([], "ClaimID string, ListedDate date")
    want, known = [], prior.drop("IDDATE")
    for day in days:
        found = find_overpayments(lines.where(F.col("PaidDate") <= day), known, excluded, day).collect()
        want += found
        known = known.union(spark.createDataFrame([(r["CLAIM"], 1490) for r in found], known.schema))
    calls, match = [], A_.scenario_pairs
    monkeypatch.setattr(A_, "scenario_pairs", lambda *args: calls.append(1) or match(*args))
    got = followup.backfill_runs(spark, lines, prior, excluded, days, f"{new_database(spark, 'backfill_once')}.findings").collect()
    assert sorted(got) == sorted(want) and len(want) > 1 and len({r["IDDATE"] for r in want}) > 1
    assert len(calls) == 1


def test_stays_match_day_by_day_merging(spark, folder):
    rows = spark.read.parquet(f"{folder}/claim_lines.parquet").distinct().where(
        "Claim_Sub = 'PAID' AND BillType IN ('0111', '0117') AND MemberID IS NOT NULL AND AdmitDate <= DischargeDate").collect()
    stays = []
    for r in sorted(rows, key=lambda r: (r["MemberID"], r["AdmitDate"])):
        if not stays or stays[-1][0] != r["MemberID"] or r["AdmitDate"] > stays[-1][2]:
            stays.append([r["MemberID"], r["AdmitDate"], r["DischargeDate"], set(), set(), Decimal(0)])
        stay = stays[-1]
        stay[2] = max(stay[2], r["DischargeDate"])
        stay[3].add(r["ClaimID"])
        stay[4] |= {r["ProviderID"]} - {None}
        stay[5] += r["LinePaid"] or 0
    found = member_inpatient_stays(spark, folder).orderBy("MemberID", "stay_begin").collect()
    assert [tuple(r)[:6] for r in found] == [(m, a, b, len(c), len(p), paid) for m, a, b, c, p, paid in stays]
    for last, r in zip([None, *found], found):
        same = last is not None and last["MemberID"] == r["MemberID"]
        assert r["days_since_last"] == ((r["stay_begin"] - last["stay_end"]).days if same else None)


def test_stays_are_one_when_linked_through_a_third(spark):
    day = dt.date(2024, 5, 1)
    rows = [A(ClaimID=c, BillType="0111", AdmitDate=day + dt.timedelta(a), DischargeDate=day + dt.timedelta(b))
            for c, a, b in (("1", 0, 9), ("2", 1, 2), ("3", 9, 12), ("4", 13, 13))]
    found = inpatient_stays(spark.createDataFrame(rows, LINE_SCHEMA)).orderBy("stay_begin").collect()
    assert [(r["claims"], r["days_since_last"]) for r in found] == [(3, None), (1, 1)]
