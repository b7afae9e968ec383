"""Properties of the physical plans that a result comparison cannot see."""

import os

from claimlens.plans import audit as audit_plan
from claimlens.plans import tables
from claimlens.session import new_database
from claimlens.sources.tables import read_table


def executed_plan(df) -> str:
    """The final adaptive plan, after running the query through ``df`` itself."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_filters_reach_the_scan_and_no_product(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = audit_plan.audit_overpayments(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    explained = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(Claim_Sub,PAID)" in explained and "EqualTo(LineStatus,PAID)" in explained
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scans = [line for line in explained.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("Diag_Code1" not in line for line in scans)


def test_recent_lines_prune_month_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    db = new_database(spark, "t")
    tables.publish_claim_lines(spark, read_table(spark, folder, "claim_lines"), f"{db}.cl")
    recent = tables.recent_claim_lines(spark, f"{db}.cl", "2026-12-31")
    explained = recent._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(paid_month" in explained
    lines = read_table(spark, folder, "claim_lines")
    expected = lines.where("PaidDate > DATE'2023-12-31'").count()
    assert recent.count() == expected


def test_time_range_and_retention_reads_prune_days(spark, data_dir):
    import datetime as dt

    from claimlens.sources import declared as D
    from claimlens.sources.specs import load_spec

    folder = os.path.join(data_dir, "sf0.01")
    utc = dt.timezone.utc
    db = new_database(spark, "t")
    spec = load_spec(read_table(spark, folder, "table_specs"), "session_log_daily")
    D.write_table(spark, read_table(spark, folder, "session_log"), f"{db}.log", spec)
    start, end = dt.datetime(2026, 8, 1, tzinfo=utc), dt.datetime(2026, 8, 15, tzinfo=utc)
    ranged = D.read_time_range(spark, f"{db}.log", "StartTimeUTC", start, end)
    plan = ranged._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(_partition_day" in plan
    log = read_table(spark, folder, "session_log")
    assert ranged.count() == log.where((log.StartTimeUTC >= start) & (log.StartTimeUTC < end)).count()
    as_of = dt.datetime(2026, 12, 31, tzinfo=utc)
    assert D.first_retained_day(as_of, 7_776_000_000) == dt.date(2026, 10, 2)
    retained = D.read_retained(spark, f"{db}.log", as_of, 7_776_000_000).count()
    assert retained == tables.partition_expire(spark, folder).count()


def test_audit_with_subjects_from_recent_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    db = new_database(spark, "t")
    lines = read_table(spark, folder, "claim_lines")
    tables.publish_claim_lines(spark, lines, f"{db}.cl")
    published = spark.table(f"{db}.cl").drop("paid_month")
    recent = tables.recent_claim_lines(spark, f"{db}.cl", "2026-12-31").drop("paid_month")
    prior, excluded = read_table(spark, folder, "prior_findings"), read_table(spark, folder, "excluded_claims")
    pruned = audit_plan.find_overpayments(published, prior, excluded, "2026-12-31",
                                          recent_lines=recent)
    assert pruned.collect() == audit_plan.audit_overpayments(spark, folder).collect()


def test_hot_match_groups_are_split_at_run_time(spark):
    """Made-up lines with one very hot member/provider/day/service group: with
    skew thresholds scaled down to the test's size and broadcasts off, adaptive
    execution splits the hot partition of the match join; the result equals
    the unsplit run."""
    import datetime as dt

    from test_audit_cases import LINE_SCHEMA, line

    no_prior = spark.createDataFrame([], "ClaimID string, AlgorithmID bigint")
    no_exclusions = spark.createDataFrame([], "ClaimID string")
    hot = [line(f"H{i:05d}", "20", 20 + i % 7) for i in range(4000)]
    hot += [line("K00001", "01", 30), line("K00002", "02", 30)]
    background = [line(f"B{i:05d}", "01" if i % 2 else "02", 40, MemberID=f"M{i % 400}",
                       ServiceBeginDate=dt.date(2024, 5, 1) + dt.timedelta(days=i % 30))
                  for i in range(4000)]
    lines = spark.createDataFrame(hot + background, LINE_SCHEMA).repartition(8)
    expected = audit_plan.find_overpayments(lines, no_prior, no_exclusions, "2024-12-31").collect()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = audit_plan.find_overpayments(lines, no_prior, no_exclusions, "2024-12-31")
        assert "skew=true" in executed_plan(df)
        assert df.collect() == expected
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
