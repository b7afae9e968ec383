"""The audit rule as Spark SQL text, for publishing it as a catalog view.

The text is generated from an ``AuditRule`` so it always states the same
rule, with the same plan shape, as the DataFrame plan in
``claimlens.operators.audit`` (mirrors and greatest counterpart as windows,
so the pairs are computed once); a bundle publishes it with ``CREATE VIEW``
over its input tables.  Its named subqueries (CTEs) are the audit's steps,
and ``audit_cte_query`` selects from any one of them.
"""

from __future__ import annotations

import datetime as _dt
import re

from claimlens.rules import DEFAULT_RULE, AuditRule, Scenario


def _q(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(values) -> str:
    return ", ".join(_q(v) if isinstance(v, str) else str(v) for v in values)


def _template(template: str, **columns: str) -> str:
    parts = [p for p in re.split(r"(\{\w+\})", template) if p]
    return "concat(" + ", ".join(columns[p[1:-1]] if p.startswith("{") else _q(p)
                                 for p in parts) + ")"


PAIR_LIST = """Bucket, ClaimID, IClm_Ln, DischargeStatus, Line_Amt_Paid, refClaim,
    ref_DischargeStatus, ProgramName, BillType, refBillType, ParNonPar, refParNonPar,
    Prov_TaxID, MemberID, Revenue_Code, refRevenue_Code, HCPC_CODE, refHCPC_CODE"""


def _pairs_cte(name: str, scenario: Scenario, rule: AuditRule) -> str:
    hcpc = "s.HCPC_CODE = r.HCPC_CODE" if scenario.hcpc == "equal" else "s.HCPC_CODE <> r.HCPC_CODE"
    bills = " OR ".join(f"(s.BillType = {_q(a)} AND r.BillType IN ({_in(b)}))"
                        for a, b in rule.bill_type_pairs)
    return f"""{name} AS (
  SELECT DISTINCT {_q(scenario.bucket)} AS Bucket, s.ClaimID, s.IClm_Ln, s.DischargeStatus,
    s.Line_Amt_Paid, r.ClaimID AS refClaim, r.DischargeStatus AS ref_DischargeStatus,
    s.ProgramName, s.BillType, r.BillType AS refBillType, s.ParNonPar,
    r.ParNonPar AS refParNonPar, s.Prov_TaxID, s.MemberID, s.Revenue_Code,
    r.Revenue_Code AS refRevenue_Code, s.HCPC_CODE, r.HCPC_CODE AS refHCPC_CODE
  FROM subjects s JOIN counterparts r
    ON s.MemberID = r.MemberID AND s.ProviderID = r.ProviderID
   AND s.AffiliationID = r.AffiliationID AND s.ServiceBeginDate = r.ServiceBeginDate
   AND s.ClaimFormType = r.ClaimType AND s.TOS = r.TOS AND s.Revenue_Code = r.Revenue_Code
   AND {hcpc}
  WHERE s.DischargeStatus <> r.DischargeStatus AND ({bills})
)"""


def _resolved_cte(name: str, mirrors: str) -> str:
    if mirrors == "keep":
        return f"{name}_resolved AS (SELECT * FROM {name})"
    return f"""{name}_resolved AS (
  SELECT {PAIR_LIST} FROM (
    SELECT p.*, MAX(ClaimID) OVER (
      PARTITION BY LEAST(ClaimID, refClaim), GREATEST(ClaimID, refClaim)) AS greatest_subject
    FROM {name} p)
  WHERE ClaimID = refClaim OR ClaimID = greatest_subject
)"""


def audit_ctes(as_of=_dt.date(2026, 12, 31), rule: AuditRule = DEFAULT_RULE,
               mirrors: str = "greater") -> str:
    """The WITH clause of the audit: every step as a named subquery."""
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    prefixes = " AND ".join(f"BillType NOT LIKE '{p}%'" for p in rule.denied_bill_type_prefixes)
    modifiers = ", ".join(f"IFNULL({c}, '')" for c in
                          ("MODIFIER_CD", "MODIFIER_CD2", "MODIFIER_CD3", "MODIFIER_CD4"))
    names = [f"pairs{i + 1}" for i in range(len(rule.scenarios))]
    scenario_ctes = ",\n".join(_pairs_cte(n, sc, rule) + ",\n" + _resolved_cte(n, mirrors)
                               for n, sc in zip(names, rule.scenarios))
    stacked = "\n  UNION ALL\n".join(f"  SELECT * FROM {n}_resolved" for n in names)
    rev_match = "CASE WHEN Revenue_Code = refRevenue_Code THEN Revenue_Code ELSE '' END"
    hcpc_match = "CASE WHEN HCPC_CODE = refHCPC_CODE THEN HCPC_CODE ELSE '' END"

    def joined(expr):
        return f"array_join(array_sort(collect_set({expr})), ',')"

    def listed(col):
        return f"CASE WHEN count({col}) > 0 THEN {joined(col)} END AS {col}"

    closing = ("CASE ProgramName "
               + " ".join(f"WHEN {_q(p)} THEN {_q(t)}" for p, t in rule.letter_closings)
               + f" ELSE {_q(rule.letter_closing_other)} END")
    letter = _template(rule.letter_template, codes="codes", claim="CLAIM", closing=closing)
    internal = _template(rule.internal_template, codes="codes")
    return f"""WITH
exclusions AS (
  SELECT DISTINCT UPPER(ClaimID) AS ClaimID FROM prior_findings
  WHERE AlgorithmID IN ({_in(rule.suppressing_rule_ids)})
),
paid AS (
  SELECT * FROM claim_lines
  WHERE Claim_Sub = 'PAID' AND LineStatus = 'PAID' AND LineCOB = 0
    AND LinePaid > {rule.min_line_paid} AND ClaimType = 'I' AND {prefixes}
    AND BillType NOT IN ({_in(rule.denied_bill_types)})
),
base AS (
  SELECT DISTINCT ClaimID, CAST(Line_Seq AS STRING) AS Clm_Ln, Line_Seq AS IClm_Ln, MemberID,
    ProgramName, ProviderID, AffiliationID, FED_TAX_ID AS Prov_TaxID, PaidDate AS PAID_DATE,
    ClaimBeginDate AS DOS_FROM, ClaimEndDate AS DOS_TO, PlaceOfService AS POS,
    Claim_Sub AS ClaimStatus, Revenue_Code, HCPC_CODE, MODIFIER_CD, Units AS Units_Billed,
    LineWithHoldAmt AS Tot_Clm_Discount, CoinsuranceAmt AS Tot_Clm_CoIns,
    CopayAmt AS TotClm_Cpay, InterestPaid AS InterestDays, LinePaid AS Line_Amt_Paid,
    ClaimType AS ClaimFormType, TOS, BillType, ParNonPar, ServiceBeginDate, DischargeStatus,
    MODIFIER_CD2, MODIFIER_CD3, MODIFIER_CD4
  FROM paid
  WHERE PaidDate > add_months(DATE '{day.isoformat()}', -{rule.lookback_months})
),
subjects AS (
  SELECT * FROM base WHERE {_q(rule.excluded_modifier)} NOT IN ({modifiers})
),
counterparts AS (
  SELECT * FROM paid WHERE DischargeStatus IN ({_in(rule.counterpart_discharge_statuses)})
),
{scenario_ctes},
merged AS (
{stacked}
),
best AS (
  SELECT ClaimID, MAX(refClaim) AS refClaim FROM merged GROUP BY ClaimID
),
picked AS (
  SELECT {PAIR_LIST} FROM (
    SELECT m.*, MAX(refClaim) OVER (PARTITION BY ClaimID) AS greatest_counterpart
    FROM merged m)
  WHERE refClaim = greatest_counterpart
),
kept AS (
  SELECT p.* FROM picked p LEFT ANTI JOIN exclusions e ON p.ClaimID = e.ClaimID
),
totals AS (
  SELECT Bucket, ClaimID AS CLAIM, DischargeStatus, ref_DischargeStatus, Prov_TaxID, MemberID,
    refClaim AS ReferenceClaim, SUM(Line_Amt_Paid) AS OVPAMT,
    concat({joined(rev_match)}, '/', {joined(hcpc_match)}) AS codes,
    {listed('Revenue_Code')}, {listed('refRevenue_Code')}, {listed('HCPC_CODE')},
    {listed('refHCPC_CODE')}
  FROM kept
  GROUP BY Bucket, ClaimID, DischargeStatus, ref_DischargeStatus, Prov_TaxID, MemberID, refClaim
  HAVING OVPAMT >= {rule.min_total}
),
programs AS (
  SELECT DISTINCT ClaimID, ProgramName FROM claim_lines
),
claim_programs AS (
  SELECT ClaimID, collect_set(struct(ProgramName)) AS programs FROM claim_lines GROUP BY ClaimID
),
attached AS (
  SELECT t.Bucket, t.CLAIM, t.OVPAMT, t.codes, p.program.ProgramName AS ProgramName,
    MAX(t.ReferenceClaim) AS ReferenceClaim, t.Revenue_Code, t.refRevenue_Code, t.HCPC_CODE,
    t.refHCPC_CODE
  FROM totals t
  JOIN claim_programs c ON c.ClaimID = t.CLAIM
  LEFT ANTI JOIN excluded_claims x ON x.ClaimID = t.CLAIM
  LATERAL VIEW explode(c.programs) p AS program
  GROUP BY t.Bucket, t.CLAIM, t.OVPAMT, t.codes, p.program.ProgramName, t.Revenue_Code,
    t.refRevenue_Code, t.HCPC_CODE, t.refHCPC_CODE
),
rendered AS (
  SELECT a.*, {letter} AS LETTERCOMMENT, {internal} AS INTERNALCOMMENT,
    CAST({rule.finding_status} AS BIGINT) AS Status, {_q(rule.user_id)} AS USERID,
    {_q(rule.vendor_name)} AS VENDORNAME, {_q(rule.rule_id)} AS ALGOID,
    DATE '{day.isoformat()}' AS IDDATE, {internal} AS AdjustmentCOMMENT
  FROM attached a
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CLAIM ORDER BY OVPAMT DESC,
    Bucket ASC NULLS LAST, ReferenceClaim ASC NULLS LAST, ProgramName ASC NULLS LAST,
    Revenue_Code ASC NULLS LAST, refRevenue_Code ASC NULLS LAST, HCPC_CODE ASC NULLS LAST,
    refHCPC_CODE ASC NULLS LAST, LETTERCOMMENT ASC NULLS LAST) AS rn
  FROM rendered
)
"""


FINDING_SELECT = """SELECT Bucket, CLAIM, OVPAMT, LETTERCOMMENT, INTERNALCOMMENT, Status, USERID,
  VENDORNAME, ALGOID, IDDATE, ReferenceClaim, AdjustmentCOMMENT, ProgramName, Revenue_Code,
  refRevenue_Code, HCPC_CODE, refHCPC_CODE"""


def audit_view_sql(as_of=_dt.date(2026, 12, 31), rule: AuditRule = DEFAULT_RULE,
                   mirrors: str = "greater") -> str:
    """The whole audit: one finding per claim, sorted by claim."""
    return (audit_ctes(as_of, rule, mirrors)
            + f"{FINDING_SELECT}\nFROM ranked WHERE rn = 1 ORDER BY CLAIM")


def audit_cte_query(cte: str, columns: str = "*", as_of=_dt.date(2026, 12, 31),
                    rule: AuditRule = DEFAULT_RULE) -> str:
    """Select from one step of the audit."""
    return audit_ctes(as_of, rule) + f"SELECT {columns} FROM {cte}"


# ---------------------------------------------------------------- review sheet

#: claim attributes that reviewers compare, and their names on the sheet
REVIEWED = {"ProviderID": "ProviderID", "AffiliationID": "AffiliationID", "ParNonPar": "ParNonPar",
            "DischargeStatus": "DischargeStatus", "BillType": "BillType", "TOS": "TOS", "PlaceOfService": "POS",
            "DRG_Num": "DRG_Num", "AdmitDate": "AdmitDate", "DischargeDate": "DischargeDate"}


def review_select() -> str:
    """Findings with the attributes of both claims, selected from the step ``rendered``.  The lines become one row for
    each claim (and network status, on the flagged side) before anything is joined."""
    flagged = ", ".join(f"MAX({source}) AS {name}" for source, name in REVIEWED.items() if name != "ParNonPar")
    other = ", ".join(f"MAX({source}) AS ref{name}" for source, name in REVIEWED.items())
    attributes = [f"MAX(flagged.{name}) AS {name}" if name != "ParNonPar" else "flagged.ParNonPar" for name in REVIEWED.values()]
    attributes += [f"MAX(other.ref{name}) AS ref{name}" for name in REVIEWED.values()]
    finding = [f"rendered.{name}" for name in (
        "CLAIM", "OVPAMT", "LETTERCOMMENT", "INTERNALCOMMENT", "Status", "USERID", "VENDORNAME", "ALGOID", "IDDATE")]
    finding += ["MAX(rendered.ReferenceClaim) AS ReferenceClaim", "rendered.AdjustmentCOMMENT", "rendered.ProgramName"]
    codes = [f"rendered.{name}" for name in ("Revenue_Code", "refRevenue_Code", "HCPC_CODE", "refHCPC_CODE")]
    return f"""
SELECT {", ".join(finding + attributes + codes)}
FROM rendered
INNER JOIN (SELECT ClaimID, ParNonPar, {flagged} FROM claim_lines GROUP BY ClaimID, ParNonPar) AS flagged
  ON rendered.CLAIM = flagged.ClaimID
LEFT JOIN (SELECT ClaimID, {other} FROM claim_lines GROUP BY ClaimID) AS other
  ON rendered.ReferenceClaim = other.ClaimID
GROUP BY ALL ORDER BY CLAIM"""
