"""Laws of the table and findings jobs on the project tables."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlens.plans import findings, routines, tables
from claimlens.plans.audit import AS_OF, find_overpayments
from claimlens.session import new_database
from claimlens.sources import declared as D
from claimlens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_merge_into_prior_is_idempotent(spark, sf):
    db = new_database(spark, "t")
    table = f"{db}.prior_findings"
    D.replace_table(spark, read_table(spark, sf, "prior_findings"), table)
    lines, excluded = read_table(spark, sf, "claim_lines"), read_table(spark, sf, "excluded_claims")
    found = find_overpayments(lines, spark.table(table), excluded, AS_OF)
    added = findings.merge_into_prior(spark, found, table, AS_OF)
    assert added > 0
    again = find_overpayments(lines, spark.table(table), excluded, AS_OF)
    assert findings.merge_into_prior(spark, again, table, AS_OF) == 0
    assert all(any(c.islower() for c in r.CLAIM) for r in again.collect())


def test_spec_validation(spark, sf):
    got = {r.spec_name: (r.kind, r.valid, r.reason) for r in tables.spec_validate(spark, sf).collect()}
    bad = {n for n, (_, valid, _) in got.items() if not valid}
    assert bad == {n for n in got if n.startswith("bad_")}
    assert all(reason for n, (_, valid, reason) in got.items() if not valid)
    assert got["findings_1490"][0] == "view" and got["member_paid_between"][0] == "routine"
    assert got["bad_no_body"][0] is None


def test_sql_errors_are_loud(spark, sf):
    with pytest.raises(routines.SqlRunError):
        routines.run_sql(spark, "SELECT no_such_column FROM claim_lines",
                         {"claim_lines": read_table(spark, sf, "claim_lines")})
    assert not spark.catalog.tableExists("claim_lines")


def test_routine_arguments_are_checked(spark, sf):
    spec = {"body": "SELECT 1 AS one", "arguments": [{"name": "x", "type": "STRING"}]}
    with pytest.raises(routines.SqlRunError):
        routines.run_routine(spark, spec, y="1")


def test_published_claim_lines_sorted_within_files(spark, sf):
    db = new_database(spark, "t")
    tables.publish_claim_lines(spark, read_table(spark, sf, "claim_lines"), f"{db}.cl")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.cl").where("col_name = 'Location'").first()[1]
    files = glob.glob(os.path.join(location.removeprefix("file:"), "paid_month=*", "*.parquet"))
    assert files
    for path in files:
        keys = pq.read_table(path, columns=["ClaimID", "Line_Seq"]).to_pylist()
        ordered = [(k["ClaimID"], -1 if k["Line_Seq"] is None else k["Line_Seq"]) for k in keys]
        assert ordered == sorted(ordered)
    total = spark.table(f"{db}.cl").count()
    assert total == read_table(spark, sf, "claim_lines").count()


def test_load_time_partitions(spark, sf):
    got = {r.partition_day.isoformat(): r.rows for r in tables.partition_by_load_time(spark, sf).collect()}
    log = read_table(spark, sf, "session_log")
    early = log.where(F.col("StartTimeUTC") < F.lit("2026-10-01 00:00:00+00:00").cast("timestamp")).count()
    assert got == {"2026-10-01": early, "2027-01-01": log.count() - early}


def test_replace_keeps_last_schema(spark, sf):
    out = tables.table_replace(spark, sf)
    assert out.columns == ["ClaimID", "AlgorithmID", "IDDATE"]
    assert out.count() == read_table(spark, sf, "prior_findings").count()


def test_command_line_audit_writes_new_folder_only(spark, sf, tmp_path):
    from claimlens.__main__ import main

    out = str(tmp_path / "findings")
    assert main(["audit", "--tables", sf, "--as-of", "2026-12-31", "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = find_overpayments(read_table(spark, sf, "claim_lines"),
                                 read_table(spark, sf, "prior_findings"),
                                 read_table(spark, sf, "excluded_claims"), AS_OF)
    assert written.count() == expected.count()
    with pytest.raises(Exception):
        main(["audit", "--tables", sf, "--as-of", "2026-12-31", "--out", out])


def test_findings_since_last_run_matches_reference(spark, data_dir):
    from claimlens.plans import findings_sql

    from oracle import duck, duck_rows, spark_rows

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    got = findings.findings_since_last_run(spark, folder)
    assert spark_rows(got) == duck_rows(duck(folder), findings_sql.FINDINGS_CHANGES_SQL)
    assert {r.change for r in got.collect()} <= {"new", "dropped", "changed", "same"}
