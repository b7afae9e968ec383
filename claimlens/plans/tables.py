"""Publishing tables and views under their declared definitions, and the
nested-record jobs.

Each function named after a query takes ``(spark, folder)``, reads the inputs
from ``folder``, writes into a fresh database under the session's checkpoint
folder and returns what was written, read back from the catalog.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import records
from claimlens.functions.columns import month_start
from claimlens.operators.json_records import record_values, typed_records
from claimlens.operators.schema_infer import infer_fields, merged_fields
from claimlens.session import new_database
from claimlens.sources import declared as D
from claimlens.sources.specs import load_spec, partition_of, validate_specs
from claimlens.sources.strict import load_strict
from claimlens.sources.tables import read_table, table_path

SESSION_LOG_COLUMNS = ("Uuid", "ID", "StartTimeUTC", "EndTimeUTC", "Source")
UTC = _dt.timezone.utc


def _specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_specs")


def _session_log_table(spark: SparkSession, folder: str, spec_name: str, label: str):
    db = new_database(spark, label)
    spec = load_spec(_specs(spark, folder), spec_name)
    name = f"{db}.session_log"
    D.write_table(spark, read_table(spark, folder, "session_log"), name, spec)
    return name, spec


def _day_counts(spark: SparkSession, name: str) -> DataFrame:
    return (spark.table(name).groupBy(F.col(D.PARTITION_DAY).alias("partition_day"))
            .agg(F.count(F.lit(1)).alias("rows")))


def table_write_declared(spark: SparkSession, folder: str) -> DataFrame:
    """The run log written under a declared definition, read back."""
    name, _ = _session_log_table(spark, folder, "session_log_clustered", "declared")
    return D.read_declared(spark, name).select(*SESSION_LOG_COLUMNS)


def cluster_write(spark: SparkSession, folder: str) -> DataFrame:
    """The run log stored clustered on Uuid (files sorted, ranges disjoint)."""
    name, _ = _session_log_table(spark, folder, "session_log_clustered", "clustered")
    return D.read_declared(spark, name).select(*SESSION_LOG_COLUMNS)


def partition_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day partition of the run log partitioned by its start day."""
    name, _ = _session_log_table(spark, folder, "session_log_daily", "daily")
    return _day_counts(spark, name)


def partition_by_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per load-day partition after two appends loaded at different times."""
    db = new_database(spark, "loadtime")
    spec = load_spec(_specs(spark, folder), "session_log_loadtime")
    log = read_table(spark, folder, "session_log")
    name = f"{db}.session_log"
    cut = _dt.datetime(2026, 10, 1, tzinfo=UTC)
    early = log.where(F.col("StartTimeUTC") < F.lit(cut))
    late = log.where(~(F.col("StartTimeUTC") < F.lit(cut)) | F.col("StartTimeUTC").isNull())
    D.write_table(spark, early, name, spec, mode="append", loaded_at=cut)
    D.write_table(spark, late, name, spec, mode="append",
                  loaded_at=_dt.datetime(2027, 1, 1, tzinfo=UTC))
    return _day_counts(spark, name)


def partition_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per integer-range bucket of the run log's batch number."""
    name, _ = _session_log_table(spark, folder, "session_log_range", "ranged")
    return (spark.table(name)
            .groupBy(F.col(D.RANGE_KIND).alias("bucket_kind"),
                     F.col(D.RANGE_START).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("rows")))


def partition_expire(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after day partitions past their 90-day retention are dropped."""
    name, spec = _session_log_table(spark, folder, "session_log_daily", "expire")
    part = partition_of(spec)
    D.expire_partitions(spark, name, _dt.datetime(2026, 12, 31, tzinfo=UTC),
                        part["expiration_ms"], part["unit"])
    return D.read_declared(spark, name).select(*SESSION_LOG_COLUMNS)


def table_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run log evolved to a definition that adds a nullable record."""
    name, _ = _session_log_table(spark, folder, "session_log_daily", "evolve")
    D.evolve_table(spark, name, load_spec(_specs(spark, folder), "session_log_v2"))
    return D.read_declared(spark, name).select(*SESSION_LOG_COLUMNS, "Host")


def table_evolve_with_views(spark: SparkSession, folder: str) -> DataFrame:
    """What three views over the daily run log return, and whether they kept description and label, after the
    log's definition got a new record."""
    name, _ = _session_log_table(spark, folder, "session_log_daily", "views")
    database = name.partition(".")[0]
    views = {"runs_all": f"SELECT * EXCEPT ({D.PARTITION_DAY}) FROM session_log",
             "runs_manual": "SELECT * FROM runs_all WHERE Source = 'manual'",
             "runs_per_source": "SELECT Source, COUNT(*) AS runs FROM runs_all GROUP BY Source"}
    for view, query in views.items():
        D.publish_view(spark, f"{database}.{view}", query, {"view": view}, f"the run log: {view}", database)
    D.evolve_table(spark, name, load_spec(_specs(spark, folder), "session_log_v2"))
    found = None
    for view in views:
        table = spark.table(f"{database}.{view}")
        kept = (spark.catalog.getTable(f"{database}.{view}").description == f"the run log: {view}"
                and D.table_properties(spark, f"{database}.{view}").get("view") == view)
        one = table.agg(F.count("*").alias("rows")).select(
            F.lit(view).alias("view_name"), F.array(*map(F.lit, sorted(table.columns))).alias("columns"), "rows",
            F.lit(kept).alias("metadata_kept"))
        found = one if found is None else found.unionByName(one)
    return found


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """A table fully replaced three times; it ends holding the last rows only."""
    db = new_database(spark, "replace")
    name = f"{db}.target"
    excluded = read_table(spark, folder, "excluded_claims")
    D.replace_table(spark, excluded, name)
    D.replace_table(spark, excluded, name)
    D.replace_table(spark, read_table(spark, folder, "prior_findings"), name)
    return spark.table(name)


def view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The prior-findings view of rule 1490 published from its definition."""
    db = new_database(spark, "views")
    spark.sql(f"CREATE TABLE {db}.prior_findings USING parquet "
              f"LOCATION '{table_path(folder, 'prior_findings')}'")
    spec = load_spec(_specs(spark, folder), "findings_1490")
    name = f"{db}.findings_1490"
    D.publish_view(spark, name, spec["view_query"], spec.get("labels"),
                   spec.get("description"), database=db)
    return spark.table(name)


def publish_claim_lines(spark: SparkSession, lines: DataFrame, name: str) -> None:
    """Publish claim lines partitioned by paid month, each file sorted by claim
    and line, so audits that read recent months prune the rest."""
    rows = lines.withColumn("paid_month", month_start("PaidDate"))
    D.replace_table(spark, D.lay_out(rows, ["paid_month"], ["ClaimID", "Line_Seq"]), name,
                    ["paid_month"], description="claim lines by paid month")


def recent_claim_lines(spark: SparkSession, name: str, as_of, months: int = 36) -> DataFrame:
    """Lines of a table published by :func:`publish_claim_lines` paid strictly
    after ``as_of`` less ``months``: the filter is stated on the paid month as
    well, so only the recent month partitions are read."""
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    cutoff = F.add_months(F.lit(day), -months)
    return (spark.table(name).where(F.col("paid_month") >= F.trunc(cutoff, "month"))
            .where(F.col("PaidDate") > cutoff))


def claim_lines_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per paid-month partition of the published claim lines."""
    db = new_database(spark, "claims")
    name = f"{db}.claim_lines"
    publish_claim_lines(spark, read_table(spark, folder, "claim_lines"), name)
    return spark.table(name).groupBy("paid_month").agg(F.count(F.lit(1)).alias("rows"))


def spec_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared definition with its kind and whether it is valid."""
    return validate_specs(_specs(spark, folder))


# ------------------------------------------------------------ nested records

def table_write_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Claim documents conformed to the declared nested table, read back."""
    db = new_database(spark, "nested")
    spec = load_spec(_specs(spark, folder), "claim_records")
    docs = records.claim_records(read_table(spark, folder, "claim_json"))
    fields = [{"name": "record_id", "type": "INTEGER", "mode": "REQUIRED"}] + spec["schema"]
    name = f"{db}.claim_records"
    D.write_table(spark, docs, name, dict(spec, schema=fields))
    return spark.table(name)


def _claim_records_spec(spark: SparkSession, folder: str) -> dict:
    spec = load_spec(_specs(spark, folder), "claim_records")
    return dict(spec, schema=[{"name": "record_id", "type": "INTEGER", "mode": "REQUIRED"}, *spec["schema"]])


def with_fields(fields: list[dict], record: str, added: list[dict]) -> list[dict]:
    """The field list with ``added`` last in the record named ``record``."""
    return [dict(f, fields=[*f["fields"], *added]) if f["name"] == record else f for f in fields]


def claim_records_redefine(spark: SparkSession, folder: str) -> DataFrame:
    """Stored claim documents brought under a definition with a phone number for members, units for lines and
    files sorted by claim."""
    spec = _claim_records_spec(spark, folder)
    name = f"{new_database(spark, 'redefine')}.claim_records"
    D.write_table(spark, records.claim_records(read_table(spark, folder, "claim_json")), name, spec)
    fields = with_fields(spec["schema"], "member", [{"name": "phone", "type": "STRING"}])
    fields = with_fields(fields, "lines", [{"name": "units", "type": "INTEGER"}])
    D.evolve_table(spark, name, dict(spec, schema=fields, clustering=["claim"]))
    return spark.table(name)


def require(fields: list[dict], paths: tuple[str, ...], prefix: str = "") -> list[dict]:
    """The field list with the fields at ``paths`` (names joined with dots) REQUIRED."""
    found = []
    for field in fields:
        path = prefix + field["name"]
        if field.get("fields"):
            field = dict(field, fields=require(field["fields"], paths, f"{path}."))
        found.append(dict(field, mode="REQUIRED") if path in paths else field)
    return found


def claim_records_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Claim documents loaded with members' ids and lines' numbers and service codes required: which documents
    are set aside, and which fields they break how often."""
    spec = _claim_records_spec(spark, folder)
    spec["schema"] = require(spec["schema"], ("claim", "member.id", "lines.seq", "lines.hcpc"))
    docs = records.claim_records(read_table(spark, folder, "claim_json"), keep=["body"])
    return load_strict(spark, docs, f"{new_database(spark, 'strict')}.claim_records", spec, "record_id", ["body"])


def json_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths, types and modes of the claim documents, over all rows."""
    return infer_fields(read_table(spark, folder, "claim_json"))


def json_map_to_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Digit-keyed diagnoses and adjudication codes as entry lists."""
    return records.map_entries_of(read_table(spark, folder, "claim_json"))


def json_normalize_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines of each document with their modifiers as entry lists."""
    return records.normalized_lines_of(read_table(spark, folder, "claim_json"))


def claim_json_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Claim documents flattened to claim-line rows."""
    return records.claim_lines_of(read_table(spark, folder, "claim_json"))


def json_land_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Claim documents landed in a typed table by the fields found in them, read back value by value."""
    docs, name = read_table(spark, folder, "claim_json"), f"{new_database(spark, 'landed')}.documents"
    fields = merged_fields(docs)
    D.replace_table(spark, typed_records(docs, fields, keep=["record_id"]), name)
    return record_values(spark.table(name), fields, ["record_id"])
