"""Hand-sized audit cases: two one-line claims A (status 01, paid 40) and
B (status 02, paid 60) that pass every filter and share all match keys.
All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from claimlens.plans.audit import find_overpayments

AS_OF = dt.date(2024, 12, 31)

LINE_SCHEMA = T.StructType([
    T.StructField("ClaimID", T.StringType()), T.StructField("Line_Seq", T.LongType()),
    T.StructField("MemberID", T.StringType()), T.StructField("ProviderID", T.StringType()),
    T.StructField("AffiliationID", T.StringType()), T.StructField("FED_TAX_ID", T.StringType()),
    T.StructField("ProgramName", T.StringType()), T.StructField("ParNonPar", T.StringType()),
    T.StructField("Claim_Sub", T.StringType()), T.StructField("LineStatus", T.StringType()),
    T.StructField("LineCOB", T.DecimalType(38, 9)), T.StructField("LinePaid", T.DecimalType(38, 9)),
    T.StructField("ClaimType", T.StringType()), T.StructField("BillType", T.StringType()),
    T.StructField("PaidDate", T.DateType()), T.StructField("ServiceBeginDate", T.DateType()),
    T.StructField("ClaimBeginDate", T.DateType()), T.StructField("ClaimEndDate", T.DateType()),
    T.StructField("DischargeStatus", T.StringType()), T.StructField("TOS", T.StringType()),
    T.StructField("Revenue_Code", T.StringType()), T.StructField("HCPC_CODE", T.StringType()),
    T.StructField("MODIFIER_CD", T.StringType()), T.StructField("MODIFIER_CD2", T.StringType()),
    T.StructField("MODIFIER_CD3", T.StringType()), T.StructField("MODIFIER_CD4", T.StringType()),
    T.StructField("PlaceOfService", T.StringType()), T.StructField("Units", T.LongType()),
    T.StructField("LineWithHoldAmt", T.DecimalType(38, 9)),
    T.StructField("CoinsuranceAmt", T.DecimalType(38, 9)),
    T.StructField("CopayAmt", T.DecimalType(38, 9)),
    T.StructField("InterestPaid", T.DecimalType(38, 9)),
    T.StructField("DRG_Num", T.StringType()), T.StructField("AdmitDate", T.DateType()),
    T.StructField("DischargeDate", T.DateType()),
])


def line(claim, status, paid, **changes):
    row = dict(ClaimID=claim, Line_Seq=1, MemberID="M1", ProviderID="P1", AffiliationID="AF1",
               FED_TAX_ID="T1", ProgramName="MA", ParNonPar="P", Claim_Sub="PAID",
               LineStatus="PAID", LineCOB=Decimal(0), LinePaid=Decimal(str(paid)), ClaimType="I",
               BillType="0131", PaidDate=dt.date(2024, 6, 1),
               ServiceBeginDate=dt.date(2024, 5, 1), ClaimBeginDate=dt.date(2024, 5, 1),
               ClaimEndDate=dt.date(2024, 5, 2), DischargeStatus=status, TOS="IP",
               Revenue_Code="0450", HCPC_CODE="99283", MODIFIER_CD=None, MODIFIER_CD2=None,
               MODIFIER_CD3=None, MODIFIER_CD4=None, PlaceOfService="21", Units=1,
               LineWithHoldAmt=Decimal(0), CoinsuranceAmt=Decimal(0), CopayAmt=Decimal(0),
               InterestPaid=Decimal(0), DRG_Num="100", AdmitDate=dt.date(2024, 5, 1),
               DischargeDate=dt.date(2024, 5, 2))
    row.update(changes)
    return tuple(row[f.name] for f in LINE_SCHEMA.fields)


def A(**changes):
    return line("A", "01", 40, **changes)


def B(**changes):
    return line("B", "02", 60, **changes)


CASES = {
    "mirrored pair reported once": ([A(), B()], [], [], [("B", 60, "A")]),
    "one-way pair": ([A(), B(BillType="0137")], [], [], [("A", 40, "B")]),
    "statuses must differ": ([A(), B(DischargeStatus="01")], [], [], []),
    "deny list wins": ([A(BillType="0111"), B(BillType="0117")], [], [], []),
    "modifier binds only subject": ([A(), B(MODIFIER_CD3="25")], [], [], [("A", 40, "B")]),
    "cutoff strict, subject only": ([A(), B(PaidDate=dt.date(2021, 12, 31))], [], [],
                                    [("A", 40, "B")]),
    "minimum inclusive": ([A(), B(LinePaid=Decimal("10"))], [], [], [("B", 10, "A")]),
    "minimum after mirrors": ([A(), B(LinePaid=Decimal("9.99"))], [], [], []),
    "line floor strict": ([A(LinePaid=Decimal("5")), B()], [], [], []),
    "prior list upper-cased": ([A(), B()], [("b", 14)], [], []),
    "other rule ids do not suppress": ([A(), B()], [("B", 99)], [], [("B", 60, "A")]),
    "lower-case claims escape": ([line("a", "01", 40), line("b", "02", 60)], [("b", 14)], [],
                                 [("b", 60, "a")]),
    "exclusion list": ([A(), B()], [], ["B"], []),
    "greatest counterpart as string": (
        [A(), line("9", "02", 60, BillType="0137"), line("10", "02", 60, BillType="0137")],
        [], [], [("A", 40, "9")]),
    "NULL bill type fails": ([A(BillType=None), B()], [], [], []),
    "self pair keeps larger": ([A(), line("A", "02", 60, Line_Seq=2)], [], [], [("A", 60, "A")]),
    "counterpart repeats collapse": ([A(), A(Line_Seq=2), B()], [], [], [("B", 60, "A")]),
    "double count quirk": ([A(), A(Line_Seq=2, ParNonPar="N"), B()], [], [],
                           [("B", 120, "A")]),
    "status list binds counterpart": ([A(DischargeStatus="20"), B()], [], [], [("A", 40, "B")]),
    "NULL keys do not match": ([A(HCPC_CODE=None), B(HCPC_CODE=None)], [], [], []),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(spark, case):
    lines, prior, excluded, expected = CASES[case]
    lines_df = spark.createDataFrame(lines, LINE_SCHEMA)
    prior_df = spark.createDataFrame(prior, "ClaimID string, AlgorithmID bigint")
    excluded_df = spark.createDataFrame([(c,) for c in excluded], "ClaimID string")
    got = find_overpayments(lines_df, prior_df, excluded_df, AS_OF).collect()
    assert [(r.CLAIM, float(r.OVPAMT), r.ReferenceClaim) for r in got] == \
        [(c, float(a), r) for c, a, r in expected]


def test_repeats_and_order_change_nothing(spark):
    rows = [A(), B(), A(Line_Seq=3, Revenue_Code="0300", HCPC_CODE="H1"),
            B(Line_Seq=3, Revenue_Code="0300", HCPC_CODE="H1")]
    base = find_overpayments(spark.createDataFrame(rows, LINE_SCHEMA),
                             spark.createDataFrame([], "ClaimID string, AlgorithmID bigint"),
                             spark.createDataFrame([], "ClaimID string"), AS_OF).collect()
    noisy = spark.createDataFrame(list(reversed(rows)) * 3, LINE_SCHEMA).repartition(3)
    again = find_overpayments(noisy, spark.createDataFrame([], "ClaimID string, AlgorithmID bigint"),
                              spark.createDataFrame([], "ClaimID string"), AS_OF).collect()
    assert base == again
    assert len(base) == 1 and base[0].OVPAMT == Decimal("120")
    assert base[0].Revenue_Code == "0300,0450" and base[0].HCPC_CODE == "99283,H1"
    assert "0300,0450/99283,H1" in base[0].LETTERCOMMENT and "B" in base[0].LETTERCOMMENT
