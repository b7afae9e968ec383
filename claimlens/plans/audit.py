"""The duplicate-payment audit, end to end, and the jobs built on its findings.

``find_overpayments`` chains the stages of ``claimlens.operators.audit`` into
one lazy plan; Spark runs it as a single job per action.  The functions named
after a query take ``(spark, folder)``, read the input tables from that folder
and return the query's DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import audit as A
from claimlens.rules import DEFAULT_RULE, SAME_REVENUE_OTHER_SERVICE, AuditRule
from claimlens.sources.tables import read_table

# The run date the stored queries use.
AS_OF = _dt.date(2026, 12, 31)


def audit_pairs(lines: DataFrame, as_of, rule: AuditRule = DEFAULT_RULE,
                mirrors: str = "greater", recent_lines: DataFrame | None = None) -> DataFrame:
    """Matched pairs of every scenario of the rule, each bucket resolved on its own
    (mirrors are resolved within a bucket).

    ``recent_lines`` may supply the subject side from a table partitioned by
    paid month (``plans.tables.recent_claim_lines``), so only the months in the
    look-back are read for subjects; counterparts always come from ``lines``.
    """
    subjects = A.audit_subjects(lines if recent_lines is None else recent_lines, as_of, rule)
    pairs = A.scenario_pairs(subjects, A.counterpart_lines(lines, rule), rule)
    return A.resolve_mirrors(pairs, mirrors)


def rendered_findings(lines: DataFrame, prior: DataFrame, excluded: DataFrame, as_of,
                      rule: AuditRule = DEFAULT_RULE, mirrors: str = "greater",
                      recent_lines: DataFrame | None = None) -> DataFrame:
    """All explained findings, before keeping one per claim."""
    return findings_of_pairs(audit_pairs(lines, as_of, rule, mirrors, recent_lines), lines, prior, excluded, as_of, rule)


def findings_of_pairs(pairs: DataFrame, lines: DataFrame, prior: DataFrame, excluded: DataFrame, as_of,
                      rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """All explained findings that resolved pairs lead to."""
    pairs = A.suppress_prior(A.pick_counterpart(pairs), prior, rule)
    totals = A.overpayment_totals(pairs, rule)
    return A.render_comments(A.attach_program(totals, lines, excluded), as_of, rule)


def find_overpayments(lines: DataFrame, prior: DataFrame, excluded: DataFrame, as_of,
                      rule: AuditRule = DEFAULT_RULE, mirrors: str = "greater",
                      recent_lines: DataFrame | None = None) -> DataFrame:
    """One explained finding per overpaid claim, sorted by claim (17 columns)."""
    return A.one_per_claim(rendered_findings(lines, prior, excluded, as_of, rule, mirrors,
                                             recent_lines))


def findings_by_program(findings: DataFrame) -> DataFrame:
    """Number of findings, overpaid total and findings of 1,000 or more per programme."""
    return (findings.groupBy("ProgramName")
            .agg(F.count(F.lit(1)).alias("findings"),
                 F.sum("OVPAMT").alias("overpaid"),
                 F.count(F.when(F.col("OVPAMT") >= 1000, True)).alias("claims_over_1000")))


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "claim_lines"), read_table(spark, folder, "prior_findings"),
            read_table(spark, folder, "excluded_claims"))


# ---------------------------------------------------------------- stored queries

def audit_overpayments(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: one explained overpayment finding per claim."""
    lines, prior, excluded = _inputs(spark, folder)
    return find_overpayments(lines, prior, excluded, AS_OF)


def audit_keep_mirrors(spark: SparkSession, folder: str) -> DataFrame:
    """The audit with mutual pairs left unresolved, so both claims can be reported."""
    lines, prior, excluded = _inputs(spark, folder)
    return find_overpayments(lines, prior, excluded, AS_OF, mirrors="keep")


def audit_two_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The audit with a second scenario: same revenue code, different service code."""
    lines, prior, excluded = _inputs(spark, folder)
    rule = DEFAULT_RULE.with_scenarios(*DEFAULT_RULE.scenarios, SAME_REVENUE_OTHER_SERVICE)
    return find_overpayments(lines, prior, excluded, AS_OF, rule)


def audit_review_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged claims' attributes beside their counterparts', for manual review."""
    lines, prior, excluded = _inputs(spark, folder)
    return A.review_sheet(rendered_findings(lines, prior, excluded, AS_OF), lines)


def findings_program_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Findings count and overpaid total per programme."""
    return findings_by_program(audit_overpayments(spark, folder))


def audit_eligible_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the audit may flag."""
    return A.eligible_lines(read_table(spark, folder, "claim_lines"), AS_OF)


def _scenario_one_pairs(lines: DataFrame) -> DataFrame:
    subjects = A.subject_lines(A.eligible_lines(lines, AS_OF))
    return A.overlap_pairs(subjects, A.counterpart_lines(lines), DEFAULT_RULE,
                           DEFAULT_RULE.scenarios[0])


def audit_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario 1 pairs of subject and counterpart lines."""
    return _scenario_one_pairs(read_table(spark, folder, "claim_lines"))


def audit_resolve_mirrors(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario 1 pairs with mutual pairs resolved to the greater subject id."""
    return A.resolve_mirrors(_scenario_one_pairs(read_table(spark, folder, "claim_lines")))


def audit_merge_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Both scenarios, each resolved on its own, stacked."""
    lines = read_table(spark, folder, "claim_lines")
    rule = DEFAULT_RULE.with_scenarios(*DEFAULT_RULE.scenarios, SAME_REVENUE_OTHER_SERVICE)
    subjects = A.subject_lines(A.eligible_lines(lines, AS_OF))
    counterparts = A.counterpart_lines(lines)
    return A.resolve_mirrors(A.scenario_pairs(subjects, counterparts, rule)).select(*A.PAIR_COLUMNS)


def audit_pick_counterpart(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved pairs against each claim's greatest counterpart only."""
    lines = read_table(spark, folder, "claim_lines")
    return A.pick_counterpart(A.resolve_mirrors(_scenario_one_pairs(lines)))


def _suppressed(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "claim_lines")
    prior = read_table(spark, folder, "prior_findings")
    return A.suppress_prior(A.pick_counterpart(A.resolve_mirrors(_scenario_one_pairs(lines))),
                            prior)


def audit_suppress_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Picked pairs without claims already reported under the suppressing rules."""
    return _suppressed(spark, folder)


def audit_overpayment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Overpaid totals per claim and counterpart, with code lists, at or above the minimum."""
    return A.overpayment_totals(_suppressed(spark, folder)).select(*A.TOTAL_COLUMNS)


def _with_programs(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "claim_lines")
    excluded = read_table(spark, folder, "excluded_claims")
    return A.attach_program(A.overpayment_totals(_suppressed(spark, folder)), lines, excluded)


def audit_attach_program(spark: SparkSession, folder: str) -> DataFrame:
    """Totals with each programme of the claim, excluded claims dropped."""
    return _with_programs(spark, folder)


def audit_render_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Findings with their letter, internal and adjustment comments."""
    return A.render_comments(_with_programs(spark, folder), AS_OF)


def audit_one_per_claim(spark: SparkSession, folder: str) -> DataFrame:
    """One finding per claim, sorted by claim."""
    return A.one_per_claim(A.render_comments(_with_programs(spark, folder), AS_OF))


def scenario_catalogue(lines: DataFrame, prior: DataFrame, as_of,
                       rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Per scenario (bucket): resolved pairs, distinct claims with a qualifying
    total after suppression, and their overpaid total, to compare scenarios
    before enabling one."""
    resolved = audit_pairs(lines, as_of, rule)
    totals = A.overpayment_totals(A.suppress_prior(A.pick_counterpart(resolved), prior, rule), rule)
    pairs = resolved.groupBy("Bucket").agg(F.count(F.lit(1)).alias("pairs"))
    found = totals.groupBy("Bucket").agg(F.countDistinct("CLAIM").alias("flagged_claims"),
                                         F.sum("OVPAMT").alias("overpaid"))
    return (pairs.join(found, "Bucket", "full_outer")
            .select("Bucket", F.coalesce("pairs", F.lit(0)).alias("pairs"),
                    F.coalesce("flagged_claims", F.lit(0)).alias("flagged_claims"), "overpaid"))


def audit_scenario_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Both scenarios side by side: pairs, flagged claims and overpaid total."""
    lines, prior, _ = _inputs(spark, folder)
    rule = DEFAULT_RULE.with_scenarios(*DEFAULT_RULE.scenarios, SAME_REVENUE_OTHER_SERVICE)
    return scenario_catalogue(lines, prior, AS_OF, rule)
