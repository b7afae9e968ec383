"""The bundle job: one clean run, and a run stopped part-way then restarted."""

import os

from claimlens.plans import audit as audit_plan
from claimlens.plans import bundle
from claimlens.session import new_database, new_work_dir
from claimlens.sources.export import read_export
from claimlens.sources.tables import read_table

from oracle import spark_rows


def test_restart_equals_clean_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines = read_table(spark, folder, "extract_files")
    specs = read_table(spark, folder, "table_specs")
    inputs = {n: f"{folder}/{n}.parquet" for n in bundle.AUDIT_INPUTS}
    db, out = new_database(spark, "b"), new_work_dir(spark, "b-out")

    def stop_during_export(step):
        if step == "export":
            raise bundle.BundleStopped(step)

    try:
        bundle.run_bundle(spark, lines, specs, inputs, out, database=db,
                          stop_at=stop_during_export)
    except bundle.BundleStopped:
        pass
    loaded_once = spark.table(f"{db}.adjustments").count()
    path = bundle.run_bundle(spark, lines, specs, inputs, out, database=db)
    assert spark.table(f"{db}.adjustments").count() == loaded_once
    assert os.listdir(out.removeprefix("file:")) == ["result_audit_overpayments"]
    expected = audit_plan.audit_overpayments(spark, folder)
    assert spark_rows(read_export(spark, path, expected.schema)) == spark_rows(expected)


def test_export_round_trip_keeps_awkward_text(spark):
    from decimal import Decimal

    from claimlens.sources.export import export_csv

    # Made-up values with separators, quotes, line breaks and edge spaces.
    rows = [("a,b", 'say "hi"', "two\nlines", "  padded  ", Decimal("12.50")),
            ("plain", None, "", "x", Decimal("0"))]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, amount decimal(38,9)")
    out = new_work_dir(spark, "t-export")
    path = export_csv(df, out, "awkward")
    path2 = export_csv(df.limit(1), out, "awkward")
    assert path == path2
    back = read_export(spark, path, df.schema).collect()
    assert [(r.c1, r.c2, r.c3, r.c4, r.amount) for r in back] == [rows[0]]
    path = export_csv(df, out, "awkward")
    got = sorted(read_export(spark, path, df.schema).collect(), key=lambda r: r.c1)
    assert [(r.c1, r.c2, r.c4, r.amount) for r in got] == \
        [(c1, c2, c4, a) for c1, c2, _, c4, a in sorted(rows)]
    assert got[0].c3 == "two\nlines" and got[1].c3 in ("", None)
