"""Analytics over claim lines: linked-claim components, approximate counts and
quantiles, and an overpayment risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.operators import audit as A
from claimlens.operators.graph import component_sizes, connected_components
from claimlens.operators.risk import score_claims
from claimlens.operators.sketches import (distinct_members_per_provider,
                                          paid_quantiles_per_revenue_code)
from claimlens.plans.audit import AS_OF
from claimlens.rules import DEFAULT_RULE
from claimlens.sources.tables import read_table


def overlap_components(pairs: DataFrame) -> DataFrame:
    """Claims linked directly or through others by overlap pairs: ClaimID, the
    smallest claim id of its component, and the component's size."""
    edges = pairs.select(F.col("ClaimID").alias("src"), F.col("refClaim").alias("dst")).distinct()
    nodes = (pairs.select(F.col("ClaimID").alias("node"))
             .unionByName(pairs.select(F.col("refClaim").alias("node"))).distinct())
    labelled = component_sizes(connected_components(edges, nodes))
    return labelled.select(F.col("node").alias("ClaimID"), "component", "size")


def overlap_claim_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of claims linked by Scenario 1 overlap pairs."""
    lines = read_table(spark, folder, "claim_lines")
    pairs = A.overlap_pairs(A.subject_lines(A.eligible_lines(lines, AS_OF)),
                            A.counterpart_lines(lines), DEFAULT_RULE, DEFAULT_RULE.scenarios[0])
    return overlap_components(pairs)


def provider_members_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct members per provider."""
    return distinct_members_per_provider(read_table(spark, folder, "claim_lines"))


def line_paid_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid amounts per revenue code."""
    return paid_quantiles_per_revenue_code(read_table(spark, folder, "claim_lines"))


def overpayment_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim scored by a model learned from earlier rule-1490 findings."""
    return score_claims(read_table(spark, folder, "claim_lines"),
                        read_table(spark, folder, "prior_findings"))


def inpatient_stays(lines: DataFrame) -> DataFrame:
    """Continuous hospital stays per member: paid inpatient bills that share a day, directly
    or through others, are one stay.

    Stays are found on the distinct date ranges of a member, which are few however many
    lines the member has.
    """
    rows = lines.where((F.col("Claim_Sub") == "PAID") & F.col("BillType").isin("0111", "0117")
                       & F.col("MemberID").isNotNull() & (F.col("DischargeDate") >= F.col("AdmitDate"))).distinct()
    span = ["MemberID", "AdmitDate", "DischargeDate"]
    in_order = Window.partitionBy("MemberID").orderBy("AdmitDate", "DischargeDate")
    before = F.max("DischargeDate").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("AdmitDate") > before), F.col("AdmitDate"))
    spans = (rows.select(*span).distinct().withColumn("begins", begins)
             .withColumn("stay_begin", F.max("begins").over(in_order)).drop("begins"))
    stays = (rows.select(*span, "ClaimID", "ProviderID", "LinePaid").join(spans, span)
             .groupBy("MemberID", "stay_begin")
             .agg(F.max("DischargeDate").alias("stay_end"), F.countDistinct("ClaimID").alias("claims"),
                  F.countDistinct("ProviderID").alias("providers"),
                  F.coalesce(F.sum("LinePaid"), F.lit(0)).cast("decimal(38,9)").alias("paid")))
    last = F.lag("stay_end").over(Window.partitionBy("MemberID").orderBy("stay_begin"))
    return stays.select("MemberID", "stay_begin", "stay_end", "claims", "providers", "paid",
                        F.date_diff("stay_begin", last).cast("bigint").alias("days_since_last"))


def member_inpatient_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's inpatient claims joined into continuous stays."""
    return inpatient_stays(read_table(spark, folder, "claim_lines"))
