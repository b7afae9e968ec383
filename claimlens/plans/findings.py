"""Keeping findings: feeding them back into the prior-findings list and
publishing them per run.

Both jobs write with Spark's own table writes: new prior findings are an
anti-joined append (so a rerun adds nothing), and run results go to a table
partitioned by run date where a rerun replaces only its own partition
(dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.audit import FINDING_COLUMNS
from claimlens.plans.audit import AS_OF, find_overpayments
from claimlens.rules import DEFAULT_RULE, AuditRule
from claimlens.session import new_database
from claimlens.sources import declared as D
from claimlens.sources.tables import read_table


def new_prior_rows(findings: DataFrame, prior: DataFrame, as_of,
                   rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Prior-finding rows for claims not yet listed under the rule (case-insensitive)."""
    rule_id = int(rule.rule_id)
    listed = (prior.where(F.col("AlgorithmID") == rule_id)
              .select(F.upper("ClaimID").alias("_key")).distinct())
    claims = findings.select(F.col("CLAIM").alias("ClaimID")).distinct()
    return (claims.join(listed, F.upper(claims["ClaimID"]) == listed["_key"], "left_anti")
            .select("ClaimID", F.lit(rule_id).cast("bigint").alias("AlgorithmID"),
                    F.lit(as_of).cast("date").alias("IDDATE")))


def merge_into_prior(spark: SparkSession, findings: DataFrame, prior_table: str, as_of,
                     rule: AuditRule = DEFAULT_RULE) -> int:
    """Append this run's claims to the prior-findings table; existing rows stay
    as they are.  Returns the number of rows added (0 on a rerun)."""
    from claimlens.session import checkpoint_root

    checkpoint_root(spark)
    prior = spark.table(prior_table)
    # Materialised in the checkpoint folder so the append does not re-read the
    # table it is adding to.
    added = new_prior_rows(findings, prior, as_of, rule).checkpoint(eager=True)
    count = added.count()
    if count:
        added.select(*prior.columns).write.insertInto(prior_table)
    return count


def findings_to_prior(spark: SparkSession, folder: str) -> DataFrame:
    """prior_findings after merging in this run's findings under rule 1490."""
    db = new_database(spark, "prior")
    table = f"{db}.prior_findings"
    D.replace_table(spark, read_table(spark, folder, "prior_findings"), table)
    lines = read_table(spark, folder, "claim_lines")
    excluded = read_table(spark, folder, "excluded_claims")
    findings = find_overpayments(lines, spark.table(table), excluded, AS_OF)
    merge_into_prior(spark, findings, table, AS_OF)
    return spark.table(table)


def publish_run(spark: SparkSession, findings: DataFrame, table: str, as_of) -> None:
    """Write one run's findings into the partition of its run date, replacing
    that partition only (even when the run found nothing); the table is
    created partitioned by IDDATE if absent."""
    if not D.table_exists(spark, table):
        empty = findings.select(*[c for c in FINDING_COLUMNS if c != "IDDATE"], "IDDATE").limit(0)
        D.replace_table(spark, empty, table, ["IDDATE"])
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    rows = findings.where(F.col("IDDATE") == F.lit(day)).drop("IDDATE")
    data_cols = [c for c in spark.table(table).columns if c != "IDDATE"]
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (IDDATE = DATE'{day.isoformat()}') "
              f"SELECT {', '.join(data_cols)} FROM {{rows}}", rows=rows)


def findings_publish_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of three runs (mid-year, year end, year end again) kept per run date."""
    db = new_database(spark, "runs")
    table = f"{db}.findings"
    lines, prior, excluded = (read_table(spark, folder, n)
                              for n in ("claim_lines", "prior_findings", "excluded_claims"))
    for as_of in (_dt.date(2026, 6, 30), _dt.date(2026, 12, 31), _dt.date(2026, 12, 31)):
        publish_run(spark, find_overpayments(lines, prior, excluded, as_of), table, as_of)
    return spark.table(table).select(*FINDING_COLUMNS)


def findings_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Claims flagged in either of two runs: ``change`` is 'new', 'dropped',
    'changed' (amount or counterpart differs) or 'same', with both runs' amounts
    and counterparts."""
    before = earlier.select("CLAIM", F.col("OVPAMT").alias("OVPAMT_before"),
                            F.col("ReferenceClaim").alias("ReferenceClaim_before"))
    after = later.select("CLAIM", F.col("OVPAMT").alias("OVPAMT_after"),
                         F.col("ReferenceClaim").alias("ReferenceClaim_after"))
    joined = before.join(after, "CLAIM", "full_outer")
    change = (F.when(F.col("OVPAMT_before").isNull(), F.lit("new"))
              .when(F.col("OVPAMT_after").isNull(), F.lit("dropped"))
              .when((F.col("OVPAMT_before") != F.col("OVPAMT_after"))
                    | ~F.col("ReferenceClaim_before").eqNullSafe(F.col("ReferenceClaim_after")),
                    F.lit("changed"))
              .otherwise(F.lit("same")))
    return joined.select("CLAIM", change.alias("change"), "OVPAMT_before", "OVPAMT_after",
                         "ReferenceClaim_before", "ReferenceClaim_after")


def findings_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """How the year-end run's findings differ from the mid-year run's, per claim."""
    lines, prior, excluded = (read_table(spark, folder, n)
                              for n in ("claim_lines", "prior_findings", "excluded_claims"))
    return findings_changes(find_overpayments(lines, prior, excluded, _dt.date(2026, 6, 30)),
                            find_overpayments(lines, prior, excluded, _dt.date(2026, 12, 31)))
