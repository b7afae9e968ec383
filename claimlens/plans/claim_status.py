"""Where each claim stands: how far it came in the audit, what remains paid on its lines, and audits of inputs that
are being replaced."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import utc_day
from claimlens.operators import audit as A
from claimlens.plans.audit import AS_OF, audit_pairs, find_overpayments, findings_of_pairs
from claimlens.plans.bundle import csv_specs
from claimlens.plans.followup import MONEY, received_adjustments
from claimlens.rules import DEFAULT_RULE, AuditRule
from claimlens.session import checkpoint_root, new_database
from claimlens.sources.declared import replace_table
from claimlens.sources.releases import publish_release, read_release
from claimlens.sources.tables import read_table

#: what stopped a claim that passed so many steps of the audit
OUTCOMES = ("not eligible", "no overlap", "mirror", "reported before", "below minimum", "excluded", "reported")


def claim_outcomes(lines: DataFrame, prior: DataFrame, excluded: DataFrame, as_of,
                   rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """For every claim the first step of the audit that stopped it, or 'reported'.

    ``failed_tests`` lists, for claims without an eligible line, the columns whose test none of their lines passes.
    ``ReferenceClaim`` is the counterpart that the audit chose, or the greatest one if all pairs were mirrored.
    The pairs are stored once; each step then adds the claims that passed it, and one grouping finds the last step.
    """
    checkpoint_root(lines.sparkSession)
    tests = {**A.paid_line_tests(rule), "PaidDate": A.recent_paid_filter(as_of, rule)}
    passed = {column: F.coalesce(test, F.lit(False)) for column, test in tests.items()}
    claims = lines.groupBy("ClaimID").agg(
        F.max(reduce(lambda a, b: a & b, passed.values())).alias("eligible"),
        F.array_compact(F.array(*[F.when(~F.max(test), F.lit(column)) for column, test in passed.items()])).alias("failed"))
    pairs = A.scenario_pairs(A.audit_subjects(lines, as_of, rule), A.counterpart_lines(lines, rule), rule).checkpoint()
    picked = A.pick_counterpart(A.resolve_mirrors(pairs)).checkpoint()
    unreported = A.suppress_prior(picked, prior, rule)
    totals = A.overpayment_totals(unreported, rule)
    found = A.attach_program(totals, lines, excluded)
    steps = [(pairs, "ClaimID", "refClaim"), (picked, "ClaimID", "refClaim"), (unreported, "ClaimID", None),
             (totals, "CLAIM", None), (found, "CLAIM", None)]
    reached = reduce(DataFrame.unionByName, [
        rows.select(F.col(claim).alias("ClaimID"), F.lit(step).alias("step"),
                    (F.col(ref) if ref else F.lit(None).cast("string")).alias("ref"))
        for step, (rows, claim, ref) in enumerate(steps, 2)])
    last = reached.groupBy("ClaimID").agg(F.max("step").alias("step"), F.max(F.struct(
        F.when(F.col("ref").isNotNull(), F.col("step")).alias("step"), "ref")).alias("chosen"))
    step = F.when(~F.col("eligible"), 0).otherwise(F.coalesce("step", F.lit(1)))
    return claims.join(last, "ClaimID", "left").select(
        "ClaimID", F.element_at(F.array(*map(F.lit, OUTCOMES)), step + 1).alias("outcome"),
        F.when(~F.col("eligible"), F.col("failed")).alias("failed_tests"), F.col("chosen.ref").alias("ReferenceClaim"))


def audit_claim_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How far every claim came in the audit of the year's end."""
    return claim_outcomes(*(read_table(spark, folder, n) for n in ("claim_lines", "prior_findings", "excluded_claims")), AS_OF)


def post_adjustments(lines: DataFrame, adjustments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What remains paid on every claim line, and the adjustments that belong to no line, with the reason.

    ``adjustments`` are those of :func:`received_adjustments`.  One names its line as ``<claim>-<number>-<more>``.
    """
    keys, prefix = ["ClaimID", "Line_Seq"], F.concat("ClaimID", F.lit("-"))
    rest = F.when(F.startswith("ClaimLineNumber", prefix), F.substr("ClaimLineNumber", F.length(prefix) + 1))
    number = F.regexp_extract(rest, "^([0-9]+)-(?s:.+)$", 1).try_cast("bigint")
    read = adjustments.withColumn("Line_Seq", number)
    paid = lines.distinct().groupBy(*keys).agg(F.sum("LinePaid").alias("paid"))
    posted = read.where("ClaimID IS NOT NULL AND Line_Seq IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("adjustments"), F.sum("LinePaidAmt").alias("adjusted"),
        F.max(utc_day("received_at")).alias("last_received"))
    balances = paid.join(posted, keys, "left").select(
        *keys, F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"), F.coalesce("adjustments", F.lit(0)).alias("adjustments"),
        F.coalesce("adjusted", F.lit(0)).cast(MONEY).alias("adjusted"), "last_received")
    unposted = read.join(lines.select(*keys).distinct(), keys, "left_anti").withColumn(
        "reason", F.when(F.col("Line_Seq").isNull(), "unreadable line number").otherwise("no such line"))
    return (balances.withColumn("balance", (F.col("paid") + F.col("adjusted")).cast(MONEY))
            .select(*keys, "paid", "adjustments", "adjusted", "balance", "last_received"),
            unposted.select(*adjustments.columns, "reason"))


def claim_line_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What remains paid on every claim line after later adjustments; those that fit no line are kept in a table."""
    spec = csv_specs(read_table(spark, folder, "table_specs"))["adjustments"]
    adjustments = received_adjustments(read_table(spark, folder, "recovery_extracts"), spec)
    balances, unposted = post_adjustments(read_table(spark, folder, "claim_lines"), adjustments)
    replace_table(spark, unposted, f"{new_database(spark, 'balances')}.unposted_adjustments")
    return balances


def audit_inputs_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Audits before, during and after all three inputs are replaced by newer ones; each sees one set of inputs."""
    checkpoint_root(spark)
    dates = {"claim_lines": "PaidDate", "prior_findings": "IDDATE", "excluded_claims": "ListedDate"}
    new = {name: read_table(spark, folder, name) for name in dates}
    database = new_database(spark, "inputs")
    publish_release(spark, database, {name: rows.where(F.col(dates[name]) <= F.lit(_dt.date(2026, 6, 30)))
                                      for name, rows in new.items()})
    before = find_overpayments(*read_release(spark, database).values(), AS_OF).checkpoint()
    opened = read_release(spark, database)
    pairs = audit_pairs(opened["claim_lines"], AS_OF).checkpoint()
    publish_release(spark, database, new)
    during = A.one_per_claim(findings_of_pairs(pairs, *opened.values(), AS_OF))
    after = find_overpayments(*read_release(spark, database).values(), AS_OF)
    return reduce(DataFrame.unionByName, [
        found.select(F.lit(name).alias("audit"), "CLAIM", "OVPAMT", "ReferenceClaim", "ProgramName")
        for name, found in (("before", before), ("during", during), ("after", after))])
