"""Stages of the duplicate-payment audit.

The audit flags a claim line (the *subject*) when another paid line (the
*counterpart*) bills the same service for the same member, provider and day
under a different discharge status.  Each stage below is a function from
DataFrames to a DataFrame; ``claimlens.plans.audit`` chains them.

Scale notes
-----------
* The only wide operation on raw claim lines is the equi-join of subjects and
  counterparts on their match keys.  Both sides are filtered and projected
  in the Parquet scan (pushed filters, pruned columns), and the join output
  is made distinct with map-side partial aggregation, so repeated lines never
  reach a second shuffle.  A hot member/provider/day group is split by
  adaptive skew-join handling; no stage collects a group into one task.
* Later stages work on pairs, which are far fewer than lines.  The pairs are
  computed once: mirrored pairs and the greatest counterpart are windows over
  a claim pair and a claim (groups bounded by the size of claims, not by
  members or providers), so the pairs plan is not duplicated into several
  branches, and from the counterpart step on the rows stay partitioned by
  claim for suppression, totals, programmes and one-per-claim.
* Lists of rule ids and codes are literals folded into the plan; nothing is
  collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import distinct_joined, fill_template, not_equal_to_any
from claimlens.rules import DEFAULT_RULE, AuditRule, Scenario

MODIFIER_COLUMNS = ("MODIFIER_CD", "MODIFIER_CD2", "MODIFIER_CD3", "MODIFIER_CD4")

# Eligible-line projection: (output name, source column).
ELIGIBLE_PROJECTION = (
    ("ClaimID", "ClaimID"),
    ("Clm_Ln", None),
    ("IClm_Ln", "Line_Seq"),
    ("MemberID", "MemberID"),
    ("ProgramName", "ProgramName"),
    ("ProviderID", "ProviderID"),
    ("AffiliationID", "AffiliationID"),
    ("Prov_TaxID", "FED_TAX_ID"),
    ("PAID_DATE", "PaidDate"),
    ("DOS_FROM", "ClaimBeginDate"),
    ("DOS_TO", "ClaimEndDate"),
    ("POS", "PlaceOfService"),
    ("ClaimStatus", "Claim_Sub"),
    ("Revenue_Code", "Revenue_Code"),
    ("HCPC_CODE", "HCPC_CODE"),
    ("MODIFIER_CD", "MODIFIER_CD"),
    ("Units_Billed", "Units"),
    ("Tot_Clm_Discount", "LineWithHoldAmt"),
    ("Tot_Clm_CoIns", "CoinsuranceAmt"),
    ("TotClm_Cpay", "CopayAmt"),
    ("InterestDays", "InterestPaid"),
    ("Line_Amt_Paid", "LinePaid"),
    ("ClaimFormType", "ClaimType"),
    ("TOS", "TOS"),
    ("BillType", "BillType"),
    ("ParNonPar", "ParNonPar"),
    ("ServiceBeginDate", "ServiceBeginDate"),
    ("DischargeStatus", "DischargeStatus"),
    ("MODIFIER_CD2", "MODIFIER_CD2"),
    ("MODIFIER_CD3", "MODIFIER_CD3"),
    ("MODIFIER_CD4", "MODIFIER_CD4"),
)

# Columns of a pair row, in output order.
PAIR_COLUMNS = (
    "Bucket", "ClaimID", "IClm_Ln", "DischargeStatus", "Line_Amt_Paid", "refClaim",
    "ref_DischargeStatus", "ProgramName", "BillType", "refBillType", "ParNonPar",
    "refParNonPar", "Prov_TaxID", "MemberID", "Revenue_Code", "refRevenue_Code",
    "HCPC_CODE", "refHCPC_CODE",
)

# Keys a subject and a counterpart must share (subject column, counterpart column).
MATCH_KEYS = (
    ("MemberID", "MemberID"),
    ("ProviderID", "ProviderID"),
    ("AffiliationID", "AffiliationID"),
    ("ServiceBeginDate", "ServiceBeginDate"),
    ("ClaimFormType", "ClaimType"),
    ("TOS", "TOS"),
    ("Revenue_Code", "Revenue_Code"),
)

TOTAL_KEYS = ("Bucket", "ClaimID", "DischargeStatus", "ref_DischargeStatus", "Prov_TaxID",
              "MemberID", "refClaim")

TOTAL_COLUMNS = ("Bucket", "CLAIM", "DischargeStatus", "ref_DischargeStatus", "Prov_TaxID",
                 "MemberID", "ReferenceClaim", "OVPAMT", "codes", "Revenue_Code",
                 "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE")

PROGRAM_COLUMNS = ("Bucket", "CLAIM", "OVPAMT", "codes", "ProgramName", "ReferenceClaim",
                   "Revenue_Code", "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE")

FINDING_COLUMNS = (
    "Bucket", "CLAIM", "OVPAMT", "LETTERCOMMENT", "INTERNALCOMMENT", "Status", "USERID",
    "VENDORNAME", "ALGOID", "IDDATE", "ReferenceClaim", "AdjustmentCOMMENT", "ProgramName",
    "Revenue_Code", "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE",
)


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def paid_line_tests(rule: AuditRule = DEFAULT_RULE) -> dict[str, Column]:
    """What each column of a paid line must be, for subjects and counterparts alike: paid, no COB,
    above the line floor, institutional and of an auditable bill type.  A NULL fails."""
    c = F.col
    bill_type = ~c("BillType").isin(*rule.denied_bill_types)
    for prefix in rule.denied_bill_type_prefixes:
        bill_type = bill_type & ~c("BillType").startswith(prefix)
    return {"Claim_Sub": c("Claim_Sub") == "PAID", "LineStatus": c("LineStatus") == "PAID", "LineCOB": c("LineCOB") == 0,
            "LinePaid": c("LinePaid") > F.lit(rule.min_line_paid), "ClaimType": c("ClaimType") == "I", "BillType": bill_type}


def paid_line_filter(rule: AuditRule = DEFAULT_RULE) -> Column:
    """All of :func:`paid_line_tests`."""
    return reduce(Column.__and__, paid_line_tests(rule).values())


def recent_paid_filter(as_of, rule: AuditRule = DEFAULT_RULE) -> Column:
    """Paid strictly after ``as_of`` less the look-back in calendar months."""
    return F.col("PaidDate") > F.add_months(_as_date(as_of), -rule.lookback_months)


def eligible_lines(lines: DataFrame, as_of, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Distinct, recent, paid institutional lines the audit may flag."""
    cols = [(F.col("Line_Seq").cast("string") if src is None else F.col(src)).alias(name)
            for name, src in ELIGIBLE_PROJECTION]
    return (lines.where(paid_line_filter(rule) & recent_paid_filter(as_of, rule))
            .select(*cols).distinct())


def subject_lines(eligible: DataFrame, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Eligible lines that carry the excluded modifier in none of the four slots."""
    return eligible.where(not_equal_to_any(rule.excluded_modifier, *MODIFIER_COLUMNS))


def audit_subjects(lines: DataFrame, as_of, rule: AuditRule = DEFAULT_RULE, also: tuple[str, ...] = ()) -> DataFrame:
    """Subject lines reduced to the 16 columns the match and the findings use, and
    the eligible-line columns in ``also``.

    Equivalent to :func:`subject_lines` over :func:`eligible_lines` for pairing.
    Repeated lines are not removed here: the pairs are made distinct right
    after the join, where partial aggregation drops repeats before any
    shuffle, so de-duplicating first would only add a shuffle of every line.
    """
    keep = ["ClaimID", "IClm_Ln", "DischargeStatus", "Line_Amt_Paid", "ProgramName",
            "BillType", "ParNonPar", "Prov_TaxID", "MemberID", "Revenue_Code", "HCPC_CODE",
            "ProviderID", "AffiliationID", "ServiceBeginDate", "ClaimFormType", "TOS"]
    src = dict((name, src) for name, src in ELIGIBLE_PROJECTION)
    return (lines.where(paid_line_filter(rule) & recent_paid_filter(as_of, rule)
                        & not_equal_to_any(rule.excluded_modifier, *MODIFIER_COLUMNS))
            .select(*[F.col(src[k]).alias(k) for k in [*keep, *also]]))


def counterpart_lines(lines: DataFrame, rule: AuditRule = DEFAULT_RULE, also: tuple[str, ...] = ()) -> DataFrame:
    """Paid lines (no date test) whose discharge status allows them as counterparts,
    projected to what the match needs and the columns in ``also`` (repeats are dropped
    after the join)."""
    keep = [src for _, src in MATCH_KEYS] + ["HCPC_CODE", "ClaimID", "DischargeStatus",
                                             "BillType", "ParNonPar"]
    return (lines.where(paid_line_filter(rule)
                        & F.col("DischargeStatus").isin(*rule.counterpart_discharge_statuses))
            .select(*keep, *also))


def _bill_type_pairs(rule: AuditRule) -> Column:
    cond = F.lit(False)
    for subject_type, counterpart_types in rule.bill_type_pairs:
        cond = cond | ((F.col("s.BillType") == subject_type)
                       & F.col("r.BillType").isin(*counterpart_types))
    return cond


def _pair_row(bucket: Column) -> list[Column]:
    """The columns of a pair row from a joined subject ``s`` and counterpart ``r``."""
    return [bucket.alias("Bucket"), F.col("s.ClaimID"), F.col("s.IClm_Ln"),
            F.col("s.DischargeStatus"), F.col("s.Line_Amt_Paid"),
            F.col("r.ClaimID").alias("refClaim"),
            F.col("r.DischargeStatus").alias("ref_DischargeStatus"), F.col("s.ProgramName"),
            F.col("s.BillType"), F.col("r.BillType").alias("refBillType"),
            F.col("s.ParNonPar"), F.col("r.ParNonPar").alias("refParNonPar"),
            F.col("s.Prov_TaxID"), F.col("s.MemberID"), F.col("s.Revenue_Code"),
            F.col("r.Revenue_Code").alias("refRevenue_Code"), F.col("s.HCPC_CODE"),
            F.col("r.HCPC_CODE").alias("refHCPC_CODE")]


def overlap_pairs(subjects: DataFrame, counterparts: DataFrame,
                  rule: AuditRule = DEFAULT_RULE, scenario: Scenario | None = None,
                  also: tuple[Column, ...] = ()) -> DataFrame:
    """Pair each subject line with counterpart lines for the same service.

    ``subjects`` has the eligible-line columns; ``counterparts`` the claim-line
    columns of :func:`counterpart_lines`.  The result is the distinct pair rows
    (``PAIR_COLUMNS``) labelled with the scenario's bucket, followed by the columns
    ``also`` of the subject ``s`` or the counterpart ``r``.
    """
    scenario = scenario or rule.scenarios[0]
    s, r = subjects.alias("s"), counterparts.alias("r")
    cond = F.lit(True)
    for s_col, r_col in MATCH_KEYS:
        cond = cond & (F.col(f"s.{s_col}") == F.col(f"r.{r_col}"))
    cond = cond & _hcpc_test(scenario)
    cond = cond & (F.col("s.DischargeStatus") != F.col("r.DischargeStatus")) & _bill_type_pairs(rule)
    return (s.join(r, cond, "inner")
            .select(*_pair_row(F.lit(scenario.bucket)), *also).distinct())


def _hcpc_test(scenario: Scenario) -> Column:
    if scenario.hcpc == "equal":
        return F.col("s.HCPC_CODE") == F.col("r.HCPC_CODE")
    if scenario.hcpc == "differ":
        return F.col("s.HCPC_CODE") != F.col("r.HCPC_CODE")
    raise ValueError(f"unknown scenario kind {scenario.hcpc!r}")


def scenario_pairs(subjects: DataFrame, counterparts: DataFrame,
                   rule: AuditRule = DEFAULT_RULE, also: tuple[Column, ...] = ()) -> DataFrame:
    """Pairs of every scenario of the rule from a single join.

    With one scenario this is :func:`overlap_pairs`.  With several, subjects
    and counterparts are joined once on the keys all scenarios share, and each
    joined row is labelled with every scenario whose service-code test it
    passes, so the lines are scanned and shuffled once however many scenarios
    the rule has.  Rows are distinct within each bucket.
    """
    if len(rule.scenarios) == 1:
        return overlap_pairs(subjects, counterparts, rule, rule.scenarios[0], also)
    s, r = subjects.alias("s"), counterparts.alias("r")
    cond = F.lit(True)
    for s_col, r_col in MATCH_KEYS:
        cond = cond & (F.col(f"s.{s_col}") == F.col(f"r.{r_col}"))
    cond = cond & (F.col("s.DischargeStatus") != F.col("r.DischargeStatus")) & _bill_type_pairs(rule)
    buckets = F.filter(F.array(*[F.when(_hcpc_test(sc), F.lit(sc.bucket))
                                 for sc in rule.scenarios]), lambda b: b.isNotNull())
    return (s.join(r, cond, "inner")
            .select(*_pair_row(F.explode(buckets)), *also).distinct())


def resolve_mirrors(pairs: DataFrame, mirrors: str = "greater") -> DataFrame:
    """Where claims x and y flag each other within a bucket, keep only the
    direction whose subject claim id is greater.  ``mirrors="keep"`` keeps both.

    One window over the unordered claim pair finds both directions in a single
    pass over the pairs.  A window group is the rows of one pair of claims, so
    its size is bounded by the lines of two claims, not by a member or provider.
    """
    from pyspark.sql import Window

    if mirrors == "keep":
        return pairs
    if mirrors != "greater":
        raise ValueError(f"unknown mirror policy {mirrors!r}")
    pair = Window.partitionBy("Bucket", F.least("ClaimID", "refClaim"),
                              F.greatest("ClaimID", "refClaim"))
    greatest_subject = F.max("ClaimID").over(pair)
    return (pairs.withColumn("_keep", (F.col("ClaimID") == F.col("refClaim"))
                             | (F.col("ClaimID") == greatest_subject))
            .where(F.col("_keep")).drop("_keep"))


def pick_counterpart(pairs: DataFrame) -> DataFrame:
    """Keep each claim's rows against its greatest counterpart id (all buckets).

    A window per claim leaves the rows partitioned by claim, which the
    suppression, totals, programme and one-per-claim steps then reuse
    without another shuffle of the pairs."""
    from pyspark.sql import Window

    best = F.max("refClaim").over(Window.partitionBy("ClaimID"))
    return (pairs.withColumn("_best", best).where(F.col("refClaim") == F.col("_best"))
            .select(*PAIR_COLUMNS))


def suppress_prior(pairs: DataFrame, prior: DataFrame, rule: AuditRule = DEFAULT_RULE,
                   claim_col: str = "ClaimID") -> DataFrame:
    """Drop claims already reported under the suppressing rule ids.

    Only the prior list is upper-cased; the subject id is compared as it is.
    """
    reported = (prior.where(F.col("AlgorithmID").isin(*rule.suppressing_rule_ids))
                .select(F.upper("ClaimID").alias(claim_col)).distinct())
    return pairs.join(reported, claim_col, "left_anti").select(*pairs.columns)


def overpayment_totals(pairs: DataFrame, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Total the subject's paid amount per claim and counterpart, list the codes,
    and keep totals at or above the rule's minimum."""
    rev_match = F.when(F.col("Revenue_Code") == F.col("refRevenue_Code"),
                       F.col("Revenue_Code")).otherwise(F.lit(""))
    hcpc_match = F.when(F.col("HCPC_CODE") == F.col("refHCPC_CODE"),
                        F.col("HCPC_CODE")).otherwise(F.lit(""))
    totals = (pairs.groupBy(*TOTAL_KEYS)
              .agg(F.sum("Line_Amt_Paid").alias("OVPAMT"),
                   F.collect_set(rev_match).alias("_rev"),
                   F.collect_set(hcpc_match).alias("_hcpc"),
                   distinct_joined("Revenue_Code").alias("Revenue_Code"),
                   distinct_joined("refRevenue_Code").alias("refRevenue_Code"),
                   distinct_joined("HCPC_CODE").alias("HCPC_CODE"),
                   distinct_joined("refHCPC_CODE").alias("refHCPC_CODE"))
              .where(F.col("OVPAMT") >= F.lit(rule.min_total)))
    codes = F.concat(F.array_join(F.array_sort("_rev"), ","), F.lit("/"),
                     F.array_join(F.array_sort("_hcpc"), ","))
    return totals.select(
        "Bucket", F.col("ClaimID").alias("CLAIM"), "DischargeStatus", "ref_DischargeStatus",
        "Prov_TaxID", "MemberID", F.col("refClaim").alias("ReferenceClaim"), "OVPAMT",
        codes.alias("codes"), "Revenue_Code", "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE")


def claim_programs(lines: DataFrame) -> DataFrame:
    """Each claim's distinct programmes over all its lines, NULL included, as
    one row per claim (a claim carries a handful of programmes).  Grouping by
    claim alone keeps the lookup partitioned the way the findings are."""
    return (lines.groupBy(F.col("ClaimID").alias("CLAIM"))
            .agg(F.collect_set(F.struct("ProgramName")).alias("_programs")))


def attach_program(totals: DataFrame, lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop excluded claims, attach each programme the claim carries and collapse
    otherwise equal findings to the greatest counterpart."""
    excluded_ids = excluded.select(F.col("ClaimID").alias("CLAIM")).distinct()
    kept = totals.join(excluded_ids, "CLAIM", "left_anti")
    with_program = (kept.join(claim_programs(lines), "CLAIM", "inner")
                    .withColumn("_program", F.explode("_programs"))
                    .withColumn("ProgramName", F.col("_program.ProgramName"))
                    .drop("_programs", "_program"))
    keys = [c for c in PROGRAM_COLUMNS if c != "ReferenceClaim"]
    return (with_program.groupBy(*keys)
            .agg(F.max("ReferenceClaim").alias("ReferenceClaim"))
            .select(*PROGRAM_COLUMNS))


def _letter_closing(rule: AuditRule) -> Column:
    closing = None
    for program, text in rule.letter_closings:
        branch = F.col("ProgramName") == program
        closing = F.when(branch, F.lit(text)) if closing is None else closing.when(branch, F.lit(text))
    other = F.lit(rule.letter_closing_other)
    return other if closing is None else closing.otherwise(other)


def render_comments(findings: DataFrame, as_of, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Write the letter, internal and adjustment comments and stamp the run constants."""
    internal = fill_template(rule.internal_template, codes=F.col("codes"))
    letter = fill_template(rule.letter_template, codes=F.col("codes"), claim=F.col("CLAIM"),
                           closing=_letter_closing(rule))
    return findings.select(
        "Bucket", "CLAIM", "OVPAMT", letter.alias("LETTERCOMMENT"),
        internal.alias("INTERNALCOMMENT"), F.lit(rule.finding_status).cast("bigint").alias("Status"),
        F.lit(rule.user_id).alias("USERID"), F.lit(rule.vendor_name).alias("VENDORNAME"),
        F.lit(rule.rule_id).alias("ALGOID"), _as_date(as_of).cast("date").alias("IDDATE"),
        "ReferenceClaim", internal.alias("AdjustmentCOMMENT"), "ProgramName", "Revenue_Code",
        "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE")


def one_per_claim(findings: DataFrame) -> DataFrame:
    """One finding per claim: the largest amount, then a fixed tie order; sorted
    by claim.  Rows per claim are few (buckets x programmes), so a window
    ranked with a group limit is cheap here."""
    from pyspark.sql import Window

    order = [F.col("OVPAMT").desc()] + [
        F.col(c).asc_nulls_last() for c in
        ("Bucket", "ReferenceClaim", "ProgramName", "Revenue_Code", "refRevenue_Code",
         "HCPC_CODE", "refHCPC_CODE", "LETTERCOMMENT")]
    w = Window.partitionBy("CLAIM").orderBy(*order)
    return (findings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(*FINDING_COLUMNS).orderBy("CLAIM"))


def review_sheet(findings: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each flagged claim's attributes beside its counterpart's.

    ``findings`` are rendered findings before one-per-claim.  Maxima are
    decomposable, so claim lines are reduced once to one row per (claim,
    ParNonPar) with partial aggregation, and the counterpart side is a
    further reduction of that to one row per claim.  The findings then join
    these claim-level rows instead of multiplying by every line of both
    claims, and the findings plan is used once.
    """
    attrs = (("ProviderID", "ProviderID"), ("AffiliationID", "AffiliationID"),
             ("DischargeStatus", "DischargeStatus"), ("BillType", "BillType"), ("TOS", "TOS"),
             ("PlaceOfService", "POS"), ("DRG_Num", "DRG_Num"), ("AdmitDate", "AdmitDate"),
             ("DischargeDate", "DischargeDate"))
    own = (lines.groupBy(F.col("ClaimID").alias("CLAIM"), "ParNonPar")
           .agg(*[F.max(src).alias(dst) for src, dst in attrs]))
    ref = (own.groupBy(F.col("CLAIM").alias("ReferenceClaim"))
           .agg(F.max("ParNonPar").alias("refParNonPar"),
                *[F.max(dst).alias("ref" + dst) for _, dst in attrs]))
    keys = ["CLAIM", "OVPAMT", "LETTERCOMMENT", "INTERNALCOMMENT", "Status", "USERID",
            "VENDORNAME", "ALGOID", "IDDATE", "AdjustmentCOMMENT", "ProgramName", "ParNonPar",
            "Revenue_Code", "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE"]
    joined = (findings.drop("Bucket").join(own, "CLAIM", "inner")
              .join(ref, "ReferenceClaim", "left"))
    ref_cols = ["refParNonPar"] + ["ref" + dst for _, dst in attrs]
    grouped = joined.groupBy(*keys).agg(
        F.max("ReferenceClaim").alias("ReferenceClaim"),
        *[F.max(dst).alias(dst) for _, dst in attrs],
        *[F.max(c).alias(c) for c in ref_cols])
    order = ["CLAIM", "OVPAMT", "LETTERCOMMENT", "INTERNALCOMMENT", "Status", "USERID",
             "VENDORNAME", "ALGOID", "IDDATE", "ReferenceClaim", "AdjustmentCOMMENT",
             "ProgramName", "ProviderID", "AffiliationID", "ParNonPar", "DischargeStatus",
             "BillType", "TOS", "POS", "DRG_Num", "AdmitDate", "DischargeDate",
             "refProviderID", "refAffiliationID", "refParNonPar", "refDischargeStatus",
             "refBillType", "refTOS", "refPOS", "refDRG_Num", "refAdmitDate",
             "refDischargeDate", "Revenue_Code", "refRevenue_Code", "HCPC_CODE",
             "refHCPC_CODE"]
    return grouped.select(*order).orderBy("CLAIM")
