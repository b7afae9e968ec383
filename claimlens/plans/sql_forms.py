"""The SQL forms the audit is written with, each as a query over the claim
tables in Spark SQL.

Each query selects from the step of the audit (``audit_view.audit_ctes``)
that uses the form, so every form is exercised on real claim data: renaming
projections, star-plus-constants, column exclusion, comparisons, IN lists,
NOT LIKE prefixes, OR of ANDs, value-absent tests, CTE chains, inner, self,
group-maximum, anti and left joins, DISTINCT, SUM, MAX, HAVING, distinct and
conditional string aggregation, first row per key, ORDER BY, LIMIT, UNION
DISTINCT and UNION ALL, UPPER, CONCAT, CAST, IFNULL, CASE and a month
look-back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.audit_view import FINDING_SELECT, audit_ctes, audit_view_sql, review_select
from claimlens.plans.routines import run_sql
from claimlens.rules import DEFAULT_RULE, SAME_REVENUE_OTHER_SERVICE
from claimlens.sources.tables import read_table

TWO_SCENARIOS = DEFAULT_RULE.with_scenarios(*DEFAULT_RULE.scenarios, SAME_REVENUE_OTHER_SERVICE)
PAIR_COLUMNS = """Bucket, ClaimID, IClm_Ln, DischargeStatus, Line_Amt_Paid, refClaim,
  ref_DischargeStatus, ProgramName, BillType, refBillType, ParNonPar, refParNonPar, Prov_TaxID,
  MemberID, Revenue_Code, refRevenue_Code, HCPC_CODE, refHCPC_CODE"""


def _run(spark: SparkSession, folder: str, text: str) -> DataFrame:
    tables = {n: read_table(spark, folder, n)
              for n in ("claim_lines", "prior_findings", "excluded_claims")}
    return run_sql(spark, text, tables)


def _step(spark, folder, select: str, rule=DEFAULT_RULE) -> DataFrame:
    return _run(spark, folder, audit_ctes(rule=rule) + select)


def scan_table(spark, folder):
    """Read a table by name."""
    return _run(spark, folder, "SELECT * FROM excluded_claims")


def project_rename(spark, folder):
    """Eligible lines: columns selected and renamed."""
    return _step(spark, folder, "SELECT * FROM base")


def project_star_literals(spark, folder):
    """Findings: one side's columns plus the run constants."""
    return _step(spark, folder, """SELECT Bucket, CLAIM, OVPAMT, codes, ProgramName,
      ReferenceClaim, Status, USERID, VENDORNAME, ALGOID, IDDATE FROM rendered""")


def project_except(spark, folder):
    """One finding per claim with helper columns removed by ``* EXCEPT``."""
    return _step(spark, folder, "SELECT * EXCEPT (rn, codes) FROM ranked WHERE rn = 1")


def filter_compare(spark, folder):
    """Paid lines: equality and range comparisons on text, money and codes."""
    return _step(spark, folder, "SELECT ClaimID, Line_Seq, LinePaid, PaidDate, BillType FROM paid")


def filter_in_list(spark, folder):
    """Counterpart lines: discharge status in the allowed list."""
    return _step(spark, folder, "SELECT ClaimID, Line_Seq, DischargeStatus FROM counterparts")


def filter_not_like(spark, folder):
    """Paid lines outside the denied bill-type prefixes."""
    return _step(spark, folder, "SELECT ClaimID, Line_Seq, BillType FROM paid")


def filter_or_of_ands(spark, folder):
    """Pairs: allowed combinations of subject and counterpart bill types."""
    return _step(spark, folder, f"SELECT {PAIR_COLUMNS} FROM pairs1")


def filter_value_absent(spark, folder):
    """Subject lines: the excluded modifier in none of four nullable columns."""
    return _step(spark, folder, """SELECT ClaimID, IClm_Ln, MODIFIER_CD, MODIFIER_CD2,
      MODIFIER_CD3, MODIFIER_CD4 FROM subjects""")


def cte_chain(spark, folder):
    """The whole audit as one chain of named subqueries."""
    return _run(spark, folder, audit_view_sql())


def join_inner(spark, folder):
    """Totals joined to each programme of the claim."""
    return _step(spark, folder, "SELECT * FROM attached")


def join_self_residual(spark, folder):
    """Claim lines joined to themselves on match keys with inequality conditions."""
    return _step(spark, folder, f"SELECT {PAIR_COLUMNS} FROM pairs1")


def join_group_max(spark, folder):
    """Pairs joined to each claim's greatest counterpart."""
    return _step(spark, folder, f"SELECT {PAIR_COLUMNS} FROM picked")


def join_anti(spark, folder):
    """Pairs without claims already reported."""
    return _step(spark, folder, f"SELECT {PAIR_COLUMNS} FROM kept")


def join_left(spark, folder):
    """Review sheet: findings left-joined to their counterpart's attributes."""
    return _step(spark, folder, review_select())


def distinct_rows(spark, folder):
    """Distinct claim and programme pairs."""
    return _step(spark, folder, "SELECT * FROM programs")


def agg_sum(spark, folder):
    """Exact money totals per claim and counterpart."""
    return _step(spark, folder, "SELECT Bucket, CLAIM, ReferenceClaim, OVPAMT FROM totals")


def agg_max(spark, folder):
    """Greatest counterpart id per claim."""
    return _step(spark, folder, "SELECT * FROM best")


def agg_having(spark, folder):
    """Totals kept by a HAVING test on the total's alias."""
    return _step(spark, folder, """SELECT Bucket, CLAIM, DischargeStatus, ref_DischargeStatus,
      ReferenceClaim, OVPAMT FROM totals""")


def agg_string_distinct(spark, folder):
    """Distinct codes per total, sorted and joined; NULL when there are none."""
    return _step(spark, folder, """SELECT CLAIM, ReferenceClaim, DischargeStatus,
      Revenue_Code, refRevenue_Code, HCPC_CODE, refHCPC_CODE FROM totals""")


def agg_string_conditional(spark, folder):
    """Matching codes per total, where a non-matching row counts as ''."""
    return _step(spark, folder, "SELECT CLAIM, ReferenceClaim, DischargeStatus, codes FROM totals")


def window_first_per_key(spark, folder):
    """The first finding per claim by a total order."""
    return _step(spark, folder, f"{FINDING_SELECT} FROM ranked WHERE rn = 1")


def sort_rows(spark, folder):
    """Findings sorted by claim."""
    return _run(spark, folder, audit_view_sql())


def limit_rows(spark, folder):
    """A preview of the first 1,000 claim lines in claim and line order."""
    return _run(spark, folder, """SELECT ClaimID, Line_Seq, LinePaid FROM claim_lines
      ORDER BY ClaimID ASC NULLS FIRST, Line_Seq ASC NULLS FIRST, LinePaid ASC NULLS FIRST
      LIMIT 1000""")


def union_distinct(spark, folder):
    """The claim pairs that either of two scenarios finds, each once."""
    return _step(spark, folder, """SELECT ClaimID, refClaim FROM pairs1_resolved
      UNION SELECT ClaimID, refClaim FROM pairs2_resolved""", TWO_SCENARIOS)


def union_all(spark, folder):
    """The claim pairs of two scenarios, as often as they are found."""
    return _step(spark, folder, """SELECT ClaimID, refClaim FROM pairs1_resolved
      UNION ALL SELECT ClaimID, refClaim FROM pairs2_resolved""", TWO_SCENARIOS)


def fn_upper(spark, folder):
    """Upper-cased ids of claims already reported under the suppressing rules."""
    return _step(spark, folder, "SELECT * FROM exclusions")


def fn_concat(spark, folder):
    """Letter and internal comments built from text and columns."""
    return _step(spark, folder, "SELECT CLAIM, ReferenceClaim, LETTERCOMMENT, INTERNALCOMMENT FROM rendered")


def fn_cast(spark, folder):
    """Line numbers as text beside their numbers."""
    return _step(spark, folder, "SELECT ClaimID, Clm_Ln, IClm_Ln FROM base")


def fn_ifnull(spark, folder):
    """Subjects tested with NULL modifiers replaced by ''."""
    return _step(spark, folder, "SELECT ClaimID, IClm_Ln FROM subjects")


def fn_case(spark, folder):
    """Letter closings chosen by programme."""
    return _step(spark, folder, "SELECT CLAIM, ReferenceClaim, ProgramName, LETTERCOMMENT FROM rendered")


def fn_date_lookback(spark, folder):
    """Lines paid after the run date less 36 months."""
    return _step(spark, folder, "SELECT ClaimID, IClm_Ln, PAID_DATE FROM base")
