"""What follows an audit: explaining totals to reviewers, asking providers for the money,
seeing what came back, and catching up on missed runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import utc_day
from claimlens.functions.types import flat_schema
from claimlens.operators import audit as A
from claimlens.operators.audit import FINDING_COLUMNS
from claimlens.plans.audit import AS_OF, audit_overpayment_totals, audit_overpayments, findings_of_pairs
from claimlens.plans.bundle import csv_specs
from claimlens.plans.findings import publish_run
from claimlens.rules import DEFAULT_RULE, AuditRule
from claimlens.session import checkpoint_root, new_database, new_work_dir
from claimlens.sources import declared as D
from claimlens.sources.delimited import CsvFormat, accepted_rows, file_verdicts, parse_lines, report_rejected
from claimlens.sources.tables import read_table

MONEY = "decimal(38,9)"


def with_detailed_comment(totals: DataFrame) -> DataFrame:
    """``totals`` with INTERNALCOMMENT: both claims and their discharge statuses in a sentence."""
    parts = ["Services on claim ", "CLAIM", " (discharge status ", "DischargeStatus",
             ") overlap services on claim ", "ReferenceClaim", " (discharge status ", "ref_DischargeStatus", ")."]
    return totals.withColumn("INTERNALCOMMENT", F.concat(
        *[F.coalesce(part, F.lit("")) if k % 2 else F.lit(part) for k, part in enumerate(parts)]))


def audit_detailed_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Each overpayment total with a sentence for internal reviewers."""
    return with_detailed_comment(audit_overpayment_totals(spark, folder)).select(
        "Bucket", "CLAIM", "DischargeStatus", "ref_DischargeStatus", "Prov_TaxID", "MemberID",
        "ReferenceClaim", "OVPAMT", "INTERNALCOMMENT")


def letters_by_provider(findings: DataFrame, lines: DataFrame) -> DataFrame:
    """One letter per provider tax id with all findings against it.

    A claim's tax id is the greatest one on its lines; findings without one share a
    letter.  Lines of claims without findings are dropped before they are grouped.
    """
    tax_ids = (lines.select(F.col("ClaimID").alias("CLAIM"), "FED_TAX_ID")
               .join(findings.select("CLAIM"), "CLAIM", "left_semi")
               .groupBy("CLAIM").agg(F.max("FED_TAX_ID").alias("Prov_TaxID")))
    found = F.struct("CLAIM", "OVPAMT", "ReferenceClaim", "LETTERCOMMENT")
    letters = (findings.join(tax_ids, "CLAIM", "left").groupBy("Prov_TaxID")
               .agg(F.count(F.lit(1)).alias("claims"), F.sum("OVPAMT").cast(MONEY).alias("overpaid"),
                    F.array_sort(F.collect_list(found)).alias("found")))
    text = F.concat(F.lit("Our review found overpaid claims. Please return a total of "),
                    F.col("overpaid").cast("string"), F.lit(" for the following claims:\n"),
                    F.array_join(F.transform("found", lambda x: x["LETTERCOMMENT"]), "\n", ""))
    items = F.transform("found", lambda x: F.struct(
        x["CLAIM"].alias("CLAIM"), x["OVPAMT"].alias("OVPAMT"), x["ReferenceClaim"].alias("ReferenceClaim")))
    return letters.select("Prov_TaxID", "claims", "overpaid", items.alias("items"), text.alias("letter"))


def provider_letters(spark: SparkSession, folder: str) -> DataFrame:
    """All findings against one provider in one letter."""
    return letters_by_provider(audit_overpayments(spark, folder), read_table(spark, folder, "claim_lines"))


def received_adjustments(lines: DataFrame, spec: dict) -> DataFrame:
    """Adjustments of the accepted extract files, each with the time it first came in.
    Rejected files are logged."""
    checkpoint_root(lines.sparkSession)
    schema = flat_schema(spec["schema"])
    parsed = parse_lines(lines, schema, CsvFormat.of(spec), keep=["received_at"]).checkpoint(eager=True)
    report_rejected(file_verdicts(lines.withColumn("table_name", F.lit("adjustments")), parsed))
    return (accepted_rows(parsed, schema, keep=["received_at"])
            .groupBy(*schema.names).agg(F.min("received_at").alias("received_at")))


def match_recoveries(findings: DataFrame, adjustments: DataFrame) -> DataFrame:
    """How much of each finding came back through adjustments received after its run date."""
    day = utc_day("received_at")
    came = (adjustments.select(F.col("ClaimID").alias("CLAIM"), "LinePaidAmt", day.alias("day"))
            .join(findings.select("CLAIM", "IDDATE"), "CLAIM").where(F.col("day") > F.col("IDDATE"))
            .groupBy("CLAIM").agg(F.count(F.lit(1)).alias("adjustments"), F.sum("LinePaidAmt").alias("paid"),
                                  F.max("day").alias("last_received")))
    recovered = (-F.coalesce("paid", F.lit(0))).cast(MONEY)
    return (findings.select("CLAIM", "IDDATE", "OVPAMT", "ReferenceClaim").join(came, "CLAIM", "left")
            .withColumn("recovered", recovered)
            .select("CLAIM", "IDDATE", "OVPAMT", "ReferenceClaim",
                    F.coalesce("adjustments", F.lit(0)).cast("bigint").alias("adjustments"), "recovered", "last_received",
                    F.when(F.col("recovered") >= F.col("OVPAMT"), "full")
                    .when(F.col("recovered") > 0, "partial").otherwise("none").alias("outcome")))


def adjustment_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Findings with what later adjustments of the same claim took back."""
    spec = csv_specs(read_table(spark, folder, "table_specs"))["adjustments"]
    return match_recoveries(audit_overpayments(spark, folder),
                            received_adjustments(read_table(spark, folder, "recovery_extracts"), spec))


def dated_pairs(lines: DataFrame, first: _dt.date, last: _dt.date, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Pairs of every run from ``first`` to ``last``, mirrors unresolved, with the days on which the
    subject (PaidDate) and the counterpart (refPaidDate) were paid."""
    known = lines.where(F.col("PaidDate") <= last)
    return A.scenario_pairs(A.audit_subjects(known, first, rule, ("PAID_DATE",)), A.counterpart_lines(known, rule, ("PaidDate",)),
                            rule, (F.col("s.PAID_DATE").alias("PaidDate"), F.col("r.PaidDate").alias("refPaidDate")))


def pairs_known(dated: DataFrame, as_of: _dt.date, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """The pairs that a run of that day finds among the lines paid by then."""
    return (dated.where((F.col("PaidDate") <= as_of) & A.recent_paid_filter(as_of, rule) & (F.col("refPaidDate") <= as_of))
            .select(*A.PAIR_COLUMNS).distinct())


def backfill_runs(spark: SparkSession, lines: DataFrame, prior: DataFrame, excluded: DataFrame,
                  run_dates: list[_dt.date], table: str) -> DataFrame:
    """Audit runs of past dates, in order, kept in ``table`` by run date.

    A run sees only rows dated up to its own date, and what earlier runs reported counts
    as reported.  Each run is stored before the next one starts.  After a stop, the same
    call goes on with the last stored run, which it replaces.

    Lines are matched once for all runs; a run picks the pairs and programmes known by
    its date, so what it costs depends on the pairs, which are far fewer than the lines.
    """
    checkpoint_root(spark)
    last = spark.table(table).agg(F.max("IDDATE")).first()[0] if D.table_exists(spark, table) else None
    due = [day for day in sorted(run_dates) if not last or day >= last]
    if due:
        work = new_work_dir(spark, "backfill-pairs")
        dated_pairs(lines, due[0], due[-1]).write.parquet(f"{work}/pairs")
        dated = spark.read.parquet(f"{work}/pairs")
        (lines.join(dated.select("ClaimID").distinct(), "ClaimID", "left_semi").groupBy("ClaimID", "ProgramName")
         .agg(F.min("PaidDate").alias("PaidDate")).write.parquet(f"{work}/programs"))
        programs = spark.read.parquet(f"{work}/programs")
    for as_of in due:
        known = prior.where(F.col("IDDATE") <= as_of).select("ClaimID", "AlgorithmID")
        if D.table_exists(spark, table):
            known = known.unionByName(spark.table(table).where(F.col("IDDATE") < as_of).select(
                F.col("CLAIM").alias("ClaimID"), F.lit(int(DEFAULT_RULE.rule_id)).cast("bigint").alias("AlgorithmID")))
        found = A.one_per_claim(findings_of_pairs(
            A.resolve_mirrors(pairs_known(dated, as_of)), programs.where(F.col("PaidDate") <= as_of), known,
            excluded.where(F.col("ListedDate") <= as_of), as_of))
        # the run reads the table that it is written to
        publish_run(spark, found.checkpoint(eager=True), table, as_of)
    return spark.table(table).select(*FINDING_COLUMNS)


def audit_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve month-end runs of the audit year, each with what was known then."""
    tables = (read_table(spark, folder, n) for n in ("claim_lines", "prior_findings", "excluded_claims"))
    ends = [_dt.date(AS_OF.year, month, 1) - _dt.timedelta(1) for month in range(2, 13)] + [AS_OF]
    return backfill_runs(spark, *tables, ends, f"{new_database(spark, 'backfill')}.findings")
