"""Keeping overpayment findings current while claim lines arrive as a stream.

A new line can only create or remove pairs inside its own *match group* (the
member, provider, affiliation, service day, claim type, type of service and
revenue code that a pair must share).  So each batch:

1. adds its lines to a line store partitioned by a member/provider bucket and
   sorted by service day, whose older batches are merged (``batch_store``);
2. finds the *affected claims*: claims with a line in a group the batch
   touched, plus the batch's own claims (their programmes may change), reading
   only the buckets and months the batch touched;
3. re-runs the audit over just the lines those claims need, read from the buckets
   and months that hold them: the paid lines of the groups they take part in decide
   their pairs, mirrors, greatest counterpart and totals, and all their own lines
   decide their programmes;
4. rewrites only the findings buckets (a hash of the claim) that hold
   affected claims: their rows are replaced, every other claim's row is kept.

After the stream is drained the findings equal a batch run over all lines.
Late lines are simply lines; nothing is dropped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.audit import FINDING_COLUMNS, one_per_claim, paid_line_filter
from claimlens.plans.audit import audit_pairs, find_overpayments, findings_of_pairs
from claimlens.rules import DEFAULT_RULE, AuditRule
from claimlens.streaming.batch_store import BatchStore
from claimlens.streaming.common import drain

MATCH_GROUP = ("MemberID", "ProviderID", "AffiliationID", "ServiceBeginDate", "ClaimType",
               "TOS", "Revenue_Code")

#: what the audit reads of a line; nothing else is stored
AUDITED_COLUMNS = (
    "ClaimID", "Line_Seq", "MemberID", "ProviderID", "AffiliationID", "FED_TAX_ID", "ProgramName", "ParNonPar",
    "Claim_Sub", "ClaimType", "TOS", "BillType", "DischargeStatus", "ServiceBeginDate", "PaidDate", "LineStatus",
    "LineCOB", "LinePaid", "Revenue_Code", "HCPC_CODE", "MODIFIER_CD", "MODIFIER_CD2", "MODIFIER_CD3", "MODIFIER_CD4")


def affected_claims(lines: DataFrame, batch: DataFrame, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """Claims whose findings a batch of new lines can change.  Only paid lines make pairs; any
    other line can change no more than its own claim's programmes."""
    paid = paid_line_filter(rule)
    touched = batch.where(paid).select(*MATCH_GROUP).distinct()
    return (lines.where(paid).join(touched, list(MATCH_GROUP), "left_semi").select("ClaimID")
            .unionByName(batch.select("ClaimID")).distinct())


def pairing_lines(lines: DataFrame, claims: DataFrame, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """The paid lines of all match groups that the claims take part in, each once."""
    paid = lines.where(paid_line_filter(rule))
    groups = paid.join(claims, "ClaimID", "left_semi").select(*MATCH_GROUP).distinct()
    return paid.join(groups, list(MATCH_GROUP), "left_semi")


def store_bucket(buckets: int) -> Column:
    """Bucket of a line in the line store: a hash of member and provider, so every
    match group lies in one bucket."""
    return F.pmod(F.xxhash64("MemberID", "ProviderID"), F.lit(buckets)).cast("int")


def service_month() -> Column:
    """Month of a line's first service day as yyyymm, 0 without one.  A match group shares
    its service day, so it lies in one month."""
    day = F.col("ServiceBeginDate")
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)).cast("int")


def in_months(months: set[int]) -> Column:
    """Whether the service day lies in one of the months, written as few ranges of days, which file statistics prune by."""
    numbers = sorted(m // 100 * 12 + m % 100 - 1 for m in months if m)
    wanted = F.col("ServiceBeginDate").isNull() if 0 in months else F.lit(False)
    for at, first in enumerate(numbers):
        if at and numbers[at - 1] == first - 1:
            continue
        last = next(n for n in numbers[at:] if n + 1 not in numbers)
        days = [_dt.date(n // 12, n % 12 + 1, 1) for n in (first, last + 1)]
        wanted = wanted | ((F.col("ServiceBeginDate") >= F.lit(days[0])) & (F.col("ServiceBeginDate") < F.lit(days[1])))
    return wanted


def finding_bucket(buckets: int) -> Column:
    """Bucket of a finding in the findings store: a hash of its claim."""
    return F.pmod(F.xxhash64("CLAIM"), F.lit(buckets)).cast("int")


def _write_finding_buckets(spark: SparkSession, rows: DataFrame, findings: str,
                           touched: list[int]) -> None:
    """Replace the touched buckets of the findings store with ``rows`` (already
    bucketed); a touched bucket with no rows left is replaced by an empty file."""
    present = {r[0] for r in rows.select("fbucket").distinct().collect()}
    if present:
        (rows.repartition("fbucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("fbucket").parquet(findings))
    empty = rows.limit(0).drop("fbucket")
    for bucket in sorted(set(touched) - present):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{findings.rstrip('/')}/fbucket={bucket}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_findings(spark: SparkSession, findings: str) -> DataFrame:
    """The findings kept by :func:`audit_stream`, one row per claim, sorted by claim."""
    return spark.read.parquet(findings).select(*FINDING_COLUMNS).orderBy("CLAIM")


def audit_stream(spark: SparkSession, stream: DataFrame, prior: DataFrame, excluded: DataFrame,
                 as_of, store: str, findings: str, checkpoint: str,
                 rule: AuditRule = DEFAULT_RULE, buckets: int = 64,
                 finding_buckets: int = 64, claim_index: str | None = None) -> None:
    """Maintain the findings store ``findings`` (Parquet, partitioned by a hash
    bucket of the claim) as lines stream in.

    Lines are stored by ``store_bucket`` and service day, and a small index of each
    claim's buckets and months, by a hash of the claim, is kept at ``claim_index``
    (by default beside the store).  A batch reads only the buckets it touched and those
    holding its affected claims' lines (looked up in the index partitions of those
    claims), of these only files with the service months in question, and rewrites only
    the finding buckets of its affected claims.
    Choose ``buckets`` so one bucket is a few times the size of a batch's
    share of it (more buckets for larger stores).
    """
    from claimlens.session import checkpoint_root

    checkpoint_root(spark)
    stream = stream.select(*AUDITED_COLUMNS)
    columns = stream.columns
    line_schema = T.StructType([*stream.schema.fields, T.StructField("bucket", T.IntegerType())])
    line_store = BatchStore(spark, store, line_schema, "bucket", ["ServiceBeginDate", "ClaimID"])
    place_schema = T.StructType([stream.schema["ClaimID"], *(T.StructField(c, T.IntegerType()) for c in ("bucket", "month", "cbucket"))])
    places = BatchStore(spark, claim_index or f"{store.rstrip('/')}_claims", place_schema, "cbucket", ["ClaimID"])

    def read_places(wanted: set[tuple[int, int]], batch_id: int) -> DataFrame:
        in_bucket = F.col("bucket").isin(sorted({bucket for bucket, _ in wanted}))
        return line_store.rows(batch_id).where(in_bucket & in_months({month for _, month in wanted})).select(*columns)

    if not _exists(spark, findings):
        none = find_overpayments(spark.createDataFrame([], stream.schema), prior, excluded, as_of, rule)
        _write_finding_buckets(spark, none.select(*FINDING_COLUMNS).withColumn(
            "fbucket", finding_bucket(finding_buckets)), findings, [0])

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"bucket": store_bucket(buckets), "month": service_month()})
        line_store.add(keyed, batch_id)
        where = keyed.select("ClaimID", "bucket", "month").distinct().withColumn(
            "cbucket", F.pmod(F.xxhash64("ClaimID"), F.lit(buckets)).cast("int")).checkpoint(eager=True)
        places.add(where, batch_id)
        touched = {tuple(r) for r in where.select("bucket", "month").distinct().collect()}
        if not touched:
            return
        claims = affected_claims(read_places(touched, batch_id), batch, rule).checkpoint(eager=True)
        claim_buckets = [r[0] for r in claims.select(
            F.pmod(F.xxhash64("ClaimID"), F.lit(buckets)).cast("int")).distinct().collect()]
        homes = (places.rows(batch_id).where(F.col("cbucket").isin(claim_buckets))
                 .join(claims, "ClaimID", "left_semi").select("bucket", "month").distinct().collect())
        lines = read_places(touched | {tuple(r) for r in homes}, batch_id)
        pairs = audit_pairs(pairing_lines(lines, claims, rule).checkpoint(eager=True), as_of, rule)
        own = lines.select("ClaimID", "ProgramName").join(claims, "ClaimID", "left_semi")
        as_claims = claims.withColumnRenamed("ClaimID", "CLAIM")
        fresh = (one_per_claim(findings_of_pairs(pairs, own, prior, excluded, as_of, rule))
                 .join(as_claims, "CLAIM", "left_semi").select(*FINDING_COLUMNS)
                 .withColumn("fbucket", finding_bucket(finding_buckets)))
        changed = [r[0] for r in as_claims.select(finding_bucket(finding_buckets)).distinct()
                   .collect()]
        kept = (spark.read.parquet(findings).where(F.col("fbucket").isin(changed))
                .join(as_claims, "CLAIM", "left_anti").select(*FINDING_COLUMNS, "fbucket"))
        _write_finding_buckets(spark, kept.unionByName(fresh).checkpoint(eager=True), findings,
                               changed)

    drain(stream, process, checkpoint)
