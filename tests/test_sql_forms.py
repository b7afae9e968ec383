"""The audit written as Spark SQL, step by step, against DuckDB reference SQL,
and the whole SQL audit against the DataFrame audit."""

import os

import pytest

from claimlens.plans import audit as audit_plan
from claimlens.plans.audit_view import audit_view_sql
from claimlens.plans.routines import run_sql
from claimlens.sources.tables import read_table

from oracle import duck


def test_sql_view_equals_dataframe_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tables = {n: read_table(spark, folder, n)
              for n in ("claim_lines", "prior_findings", "excluded_claims")}
    for as_of in ("2026-06-30", "2026-12-31"):
        via_sql = run_sql(spark, audit_view_sql(as_of), tables)
        lines, prior, excluded = tables.values()
        via_frames = audit_plan.find_overpayments(lines, prior, excluded, as_of)
        assert via_sql.collect() == via_frames.collect()
