"""Deploying definitions, and bundles whose result is kept.  Definitions, lines and stops are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from claimlens.plans import bundle, bundle_sql
from claimlens.plans.routines import SqlRunError
from claimlens.session import new_database
from claimlens.sources.tables import read_table

from oracle import duck, duck_rows, spark_rows

KEEP = ("adjusted_by_plan", "kept")


def specs(spark, definitions):
    return spark.createDataFrame([(name, json.dumps(spec)) for name, spec in definitions.items()], "spec_name string, spec_json string")


def keep(spark, folder, database, lines=None, rule=bundle.ADJUSTED_BY_PLAN, **more):
    lines = read_table(spark, folder, "extract_files").where("table_name = 'adjustments'") if lines is None else lines
    return bundle.keep_bundle_result(spark, lines, read_table(spark, folder, "table_specs"), rule, database, *KEEP, **more)


def test_kept_result_after_stops_at_every_step(spark, data_dir):
    folder, database = os.path.join(data_dir, "sf0.001"), new_database(spark, "t")
    want = duck_rows(duck(folder), bundle_sql.ADJUSTED_BY_PLAN_SQL)
    assert want == spark_rows(bundle.bundle_keep_result(spark, folder))
    spark.range(1).write.saveAsTable(f"{database}.other")
    spark.createDataFrame([("earlier",)], "own string").write.saveAsTable(f"{database}.kept")
    for step in ("load:adjustments", "publish", "keep", "drop"):
        def stop(at, step=step):
            if at == step:
                raise bundle.BundleStopped(step)
        with pytest.raises(bundle.BundleStopped):
            keep(spark, folder, database, stop_at=stop)
        assert spark_rows(spark.table(f"{database}.kept")) == (want if step == "drop" else [("earlier",)])
    for _ in range(2):
        assert spark_rows(spark.table(keep(spark, folder, database))) == want
        assert {t.name for t in spark.catalog.listTables(database)} == {"other", *KEEP}


def test_earlier_result_stays_if_the_job_fails(spark, data_dir):
    folder, database = os.path.join(data_dir, "sf0.001"), new_database(spark, "t")
    want = spark_rows(spark.table(keep(spark, folder, database)))
    lines = read_table(spark, folder, "extract_files").where("table_name = 'adjustments'")
    bad = lines.withColumn("line", F.when(F.col("line_no") == 2, "too few fields").otherwise(F.col("line")))
    with pytest.raises(bundle.BundleError):
        keep(spark, folder, database, bad.join(lines.where("line_no = 2").select("file_name"), "file_name", "left_semi"))
    with pytest.raises(Exception):
        keep(spark, folder, database, rule="SELECT raise_error('no') AS PlanID FROM adjustments")
    assert spark_rows(spark.table(f"{database}.kept")) == want
    spark.sql(f"DROP TABLE {database}.adjustments")
    spark.range(1).write.saveAsTable(f"{database}.adjustments")
    with pytest.raises(bundle.BundleError):
        keep(spark, folder, database)
    assert spark.table(f"{database}.adjustments").columns == ["id"]
