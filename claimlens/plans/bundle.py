"""The bundle job: load a bundle's extracts, publish its rule as a view, run
it once and export the result.

A bundle is a set of delimited extracts with their flat specs and an audit
rule.  Every step is idempotent, so a job stopped anywhere can simply be run
again with the same inputs and ends in the same state as one clean run:

* each extract table is replaced whole through a staging table (a failed load
  keeps the earlier table, and a rerun never appends);
* the view is created or has its query replaced;
* the export is written whole to scratch space first and then copied over the
  export folder.

Extract tables are loaded into the bundle's own database.  The audit view
reads the audit inputs (claim lines, prior findings, exclusion list) as given,
so an extract that happens to share an input's name does not change the
audit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans.audit import AS_OF, find_overpayments
from claimlens.plans.audit_view import audit_view_sql
from claimlens.rules import DEFAULT_RULE
from claimlens.sources.declared import publish_view
from claimlens.session import new_database, new_work_dir
from claimlens.sources import declared as D
from claimlens.sources.delimited import load_extract_lines, report_rejected
from claimlens.sources.export import export_csv, read_export
from claimlens.sources.specs import check_spec
from claimlens.sources.tables import read_table, table_path

AUDIT_INPUTS = ("claim_lines", "prior_findings", "excluded_claims")


class BundleStopped(RuntimeError):
    """Raised by the ``stop_at`` hook to stop a job part-way."""


def csv_specs(specs: DataFrame) -> dict[str, dict]:
    """Flat CSV specs by name.  Specs are a small, fixed metadata table."""
    import json

    out = {}
    for row in specs.select("spec_name", "spec_json").collect():
        kind, valid, _ = check_spec(row["spec_json"])
        spec = json.loads(row["spec_json"]) if valid else None
        if kind == "table" and spec and isinstance(spec.get("schema"), dict):
            out[row["spec_name"]] = spec
    return out


def load_extracts(spark: SparkSession, lines: DataFrame, specs: DataFrame, database: str,
                  stop_at: Callable[[str], None] | None = None, labels: dict | None = None) -> DataFrame:
    """Load every extract whose table has a same-named flat spec into
    ``<database>.<table>``, replacing the table whole; skip the others.

    Returns one row per file: file_name, table_name, status ('loaded',
    'rejected' or 'skipped') and rows_loaded.  The loop runs over spec names
    (a handful of tables), never over rows.
    """
    by_name = csv_specs(specs)
    tables = [r[0] for r in lines.select("table_name").distinct().collect()]
    verdicts = []
    for table in sorted(t for t in tables if t is not None):
        part = lines.where(F.col("table_name") == table)
        if table not in by_name:
            verdicts.append(part.select("file_name", "table_name").distinct()
                            .select("file_name", "table_name", F.lit("skipped").alias("status"),
                                    F.lit(0).cast("bigint").alias("rows_loaded")))
            continue
        rows, verdict = load_extract_lines(part, by_name[table])
        if stop_at:
            stop_at(f"load:{table}")
        report_rejected(verdict)
        if not verdict.where("status = 'loaded'").isEmpty():  # else the earlier table stays
            D.replace_table(spark, rows, f"{database}.{table}", labels=labels)
        verdicts.append(verdict)
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    return out


#: label of tables that a job loaded for its own use, naming the result they are for
LOADED_FOR = "loaded_for"


class BundleError(RuntimeError):
    """A bundle that can't be run."""


def keep_bundle_result(spark: SparkSession, lines: DataFrame, specs: DataFrame, rule: str, database: str, view_name: str,
                       result: str, stop_at: Callable[[str], None] | None = None) -> str:
    """Load a bundle's extracts, publish ``rule`` over them as a view, keep what it returns as the table ``result``
    and drop the loaded tables.  Returns the result's full name.

    Tables that the job loads carry a label, and only those are ever dropped: if another table has the name of an
    extract, the job stops before changing anything.  The result is replaced as a whole once the rule has run, and
    the extracts go only after that, so a job that fails or stops leaves the earlier result or the new one.  The next
    run carries on from what is there.
    """
    full, wanted = f"{database}.{result}", csv_specs(specs)
    loaded = [f"{database}.{r[0]}" for r in lines.select("table_name").distinct().collect() if r[0] in wanted]
    for name in loaded:
        if D.table_exists(spark, name) and D.table_properties(spark, name).get(LOADED_FOR) != result:
            raise BundleError(f"{name} isn't a table that this job loaded")
    verdicts = load_extracts(spark, lines, specs, database, stop_at, {LOADED_FOR: result})
    accepted = {r[0] for r in verdicts.where("status = 'loaded'").select("table_name").distinct().collect()}
    missing = [name for name in loaded if name.rpartition(".")[2] not in accepted]
    if missing:
        raise BundleError(f"no file was accepted for {', '.join(missing)}")
    if stop_at:
        stop_at("publish")
    publish_view(spark, f"{database}.{view_name}", rule, description=f"the rule behind {result}", database=database)
    if stop_at:
        stop_at("keep")
    D.replace_table(spark, spark.table(f"{database}.{view_name}"), full, description=f"what {view_name} returned")
    if stop_at:
        stop_at("drop")
    for name in loaded:
        spark.sql(f"DROP TABLE {name}")
    return full


ADJUSTED_BY_PLAN = """
SELECT PlanID, ClaimSystem, COUNT(*) AS adjustments, CAST(SUM(LinePaidAmt) AS DECIMAL(38, 9)) AS adjusted
FROM adjustments GROUP BY PlanID, ClaimSystem"""


def bundle_keep_result(spark: SparkSession, folder: str) -> DataFrame:
    """Adjustments per plan and claim system, kept after the extracts they were counted in are gone."""
    lines = read_table(spark, folder, "extract_files").where("table_name = 'adjustments'")
    kept = keep_bundle_result(spark, lines, read_table(spark, folder, "table_specs"), ADJUSTED_BY_PLAN,
                              new_database(spark, "kept"), "adjusted_by_plan", "result_adjusted_by_plan")
    return spark.table(kept)


def run_bundle(spark: SparkSession, lines: DataFrame, specs: DataFrame,
               inputs: dict[str, str], export_to: str, view_name: str = "audit_overpayments",
               as_of=AS_OF, database: str | None = None,
               stop_at: Callable[[str], None] | None = None) -> str:
    """Run one bundle end to end and return the export folder.

    ``inputs`` maps the audit's input tables to Parquet paths, registered
    without copying in the bundle's rules database, where the rule is
    published as a catalog view named ``view_name`` (created, or its query
    replaced on a rerun) and evaluated once by the export.  Extracts load into
    the bundle's own database.
    """
    database = database or new_database(spark, "bundle")
    rules_db = f"{database}_rules"
    location = (spark.sql(f"DESCRIBE DATABASE EXTENDED {database}")
                .where("info_name = 'Location'").first()["info_value"])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {rules_db} LOCATION '{location.rstrip('/')}_rules'")
    for name, path in inputs.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {rules_db}.{name} USING parquet "
                  f"LOCATION '{path}'")
    load_extracts(spark, lines, specs, database, stop_at).collect()
    if stop_at:
        stop_at("publish")
    view = f"{rules_db}.{view_name}"
    publish_view(spark, view, audit_view_sql(as_of),
                 labels={"rule": DEFAULT_RULE.rule_id},
                 description="one explained overpayment finding per claim", database=rules_db)
    if stop_at:
        stop_at("export")
    return export_csv(spark.table(view), export_to, view_name)


def _bundle_inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "extract_files"), read_table(spark, folder, "table_specs"),
            {name: table_path(folder, name) for name in AUDIT_INPUTS})


def bundle_load_run_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the audit bundle and return its CSV export read back with its types."""
    lines, specs, inputs = _bundle_inputs(spark, folder)
    out = run_bundle(spark, lines, specs, inputs, new_work_dir(spark, "bundle-out"))
    return read_export(spark, out, _findings_schema(spark, folder))


def bundle_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the bundle job part-way through, run it again with the same inputs,
    and return the export of the completed run."""
    lines, specs, inputs = _bundle_inputs(spark, folder)
    database = new_database(spark, "bundle")
    out_folder = new_work_dir(spark, "bundle-out")
    for stop_point in ("load:adjustments", "export"):
        def stop(step, at=stop_point):
            if step == at:
                raise BundleStopped(step)
        try:
            run_bundle(spark, lines, specs, inputs, out_folder, database=database, stop_at=stop)
        except BundleStopped:
            pass
    out = run_bundle(spark, lines, specs, inputs, out_folder, database=database)
    return read_export(spark, out, _findings_schema(spark, folder))


def _findings_schema(spark: SparkSession, folder: str):
    lines, prior, excluded = (read_table(spark, folder, n) for n in AUDIT_INPUTS)
    return find_overpayments(lines, prior, excluded, AS_OF).schema


def csv_load_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the accepted 'adjustments' extract files."""
    lines = read_table(spark, folder, "extract_files").where(F.col("table_name") == "adjustments")
    spec = csv_specs(read_table(spark, folder, "table_specs"))["adjustments"]
    rows, verdicts = load_extract_lines(lines, spec)
    report_rejected(verdicts)
    return rows


def csv_load_many(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file status of loading every extract with a spec into its table."""
    database = new_database(spark, "extracts")
    statuses = load_extracts(spark, read_table(spark, folder, "extract_files"),
                             read_table(spark, folder, "table_specs"), database)
    return statuses


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The audit findings exported as CSV to result_audit_overpayments, read back."""
    lines, prior, excluded = (read_table(spark, folder, n) for n in AUDIT_INPUTS)
    findings = find_overpayments(lines, prior, excluded, AS_OF)
    out = export_csv(findings, new_work_dir(spark, "exports"), "audit_overpayments")
    return read_export(spark, out, findings.schema)

