"""Writing tables under a declared definition.

``write_table`` applies a table spec to rows: column order and types, REQUIRED
columns, column descriptions, labels (table properties) and the table
description, time or integer-range partitioning and clustering.  Tables are
Parquet tables in the session catalog.

Safety: a full write goes to a staging table first and is swapped in only when
it has succeeded, so a failed write (a NULL in a REQUIRED column, a value that
does not convert) leaves the earlier table as it was and readable.

Layout at scale: rows are range-partitioned on the partition columns plus the
clustering key (or a row hash) before writing, so a hot partition value is
split across several tasks and files instead of landing in one task, and each
file is sorted by the clustering key.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import utc_day
from claimlens.functions.types import SpecError, field_type, struct_type
from claimlens.functions.required import required_nulls
from claimlens.sources.specs import partition_of

#: table property that names the columns a table's files are sorted by
CLUSTERED_BY = "clustered_by"
PARTITION_DAY = "_partition_day"
RANGE_KIND = "_range_kind"
RANGE_START = "_range_start"


# ----------------------------------------------------------------- conforming rows

def conform_column(col: Column, dtype: T.DataType, have: T.DataType | None = None) -> Column:
    """Cast a column to ``dtype``, descending into records and lists so nested fields are
    reordered and cast by name.  Fields that its present type ``have``, if given, lacks are NULL."""
    if isinstance(dtype, T.StructType):
        there = {f.name.lower(): f.dataType for f in have.fields} if isinstance(have, T.StructType) else None
        return F.when(col.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*[
            (F.lit(None).cast(f.dataType) if there is not None and f.name.lower() not in there
             else conform_column(col.getField(f.name), f.dataType, there and there[f.name.lower()])).alias(f.name)
            for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.transform(col, lambda e: conform_column(
            e, dtype.elementType, have.elementType if isinstance(have, T.ArrayType) else None))
    return col.cast(dtype)


def _present(df: DataFrame, name: str) -> bool:
    return name.lower() in {c.lower() for c in df.columns}


def conform(df: DataFrame, fields: list[dict], keep: list[str] = ()) -> DataFrame:
    """Select the declared fields in order, with declared types and descriptions, and
    then the columns in ``keep`` as they are.  A declared field missing from ``df`` is
    filled with NULL."""
    schema = struct_type(fields)
    cols = []
    for f in schema.fields:
        value = conform_column(F.col(f.name), f.dataType, df.select(f.name).schema[0].dataType) \
            if _present(df, f.name) else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name, metadata=f.metadata))
    return df.select(*cols, *keep)


def require_not_null(df: DataFrame, fields: list[dict | str], table: str = "table") -> DataFrame:
    """Fail the job, before anything is swapped in, if a REQUIRED field is NULL at any depth.
    A field given by its name alone is REQUIRED."""
    out = df
    for field in fields:
        field = {"name": field, "mode": "REQUIRED"} if isinstance(field, str) else field
        checks = required_nulls([field])
        value = F.col(field["name"])
        for path, nulls in checks:
            value = F.when(nulls > 0, F.raise_error(F.lit(f"NULL in REQUIRED field {path} of {table}"))).otherwise(value)
        if checks:
            out = out.withColumn(field["name"], value.alias(field["name"], metadata=df.schema[field["name"]].metadata))
    return out


# ------------------------------------------------------------- partition columns

def range_bucket(col: Column, start: int, end: int, interval: int) -> tuple[Column, Column]:
    """(kind, bucket_start) of an integer range partition; ``end`` is exclusive.
    Values outside [start, end) share one 'out_of_range' bucket, NULL one 'null'."""
    inside = (col >= start) & (col < end)
    kind = (F.when(col.isNull(), F.lit("null")).when(inside, F.lit("range"))
            .otherwise(F.lit("out_of_range")))
    bucket = F.when(inside, F.lit(start) + F.floor((col - F.lit(start)) / interval) * interval)
    return kind, bucket.cast("bigint")


def with_partition_columns(df: DataFrame, spec: dict, loaded_at=None) -> tuple[DataFrame, list[str]]:
    """Add the derived partition columns a spec asks for: the UTC day (or hour,
    month, year) of the time field or of ``loaded_at`` in ``_partition_day``, or
    the range bucket in ``_range_kind`` and ``_range_start``."""
    part = partition_of(spec)
    if part is None:
        return df, []
    if part["kind"] == "range":
        kind, bucket = range_bucket(F.col(part["field"]), part["start"], part["end"],
                                    part["interval"])
        return df.withColumn(RANGE_KIND, kind).withColumn(RANGE_START, bucket), \
            [RANGE_KIND, RANGE_START]
    if part["unit"] not in ("DAY", "HOUR", "MONTH", "YEAR"):
        raise SpecError(f"unsupported time partition {part['unit']}")
    if part["field"] is None:
        if loaded_at is None:
            raise SpecError("a table partitioned by load time needs loaded_at")
        source = F.lit(loaded_at).cast("timestamp")
    else:
        source = F.col(part["field"])
    if part["unit"] == "DAY":
        value = utc_day(source)
    elif part["unit"] == "HOUR":
        value = F.date_trunc("hour", source)
    else:
        value = F.trunc(utc_day(source), part["unit"].lower())
    return df.withColumn(PARTITION_DAY, value), [PARTITION_DAY]


def lay_out(df: DataFrame, partition_cols: list[str], cluster_cols: list[str]) -> DataFrame:
    """Range-partition on partition columns and clustering key (or a row hash as
    tie-breaker) and sort within partitions, so files are sorted and hot
    partition values are spread over several tasks."""
    keys = list(partition_cols) + list(cluster_cols)
    if not keys:
        return df
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], spread)
    return ranged.sortWithinPartitions(*keys)


# ---------------------------------------------------------------- catalog writes

def quoted(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _set_labels(spark: SparkSession, name: str, labels: dict) -> None:
    props = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in labels.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def restore_table(spark: SparkSession, name: str) -> None:
    """Bring back a table whose replacement stopped after it was renamed away and before
    the new one took its name."""
    if table_exists(spark, name):
        return
    database, _, table = name.rpartition(".")
    found = spark.sql(f"SHOW TABLES {'IN ' + database if database else ''} LIKE '{table}__old_*'").collect()
    if found:
        spark.sql(f"ALTER TABLE {database + '.' if database else ''}{found[0]['tableName']} RENAME TO {name}")


def _left_over(spark: SparkSession, name: str) -> str | None:
    """The folder a new table ``name`` would get, if a stopped job left it behind."""
    database, _, table = name.rpartition(".")
    home = (spark.sql(f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}")
            .where("info_name = 'Location'").first()["info_value"])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{home.rstrip('/')}/{table.lower()}")
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return path.toString() if there else None


def _create(spark: SparkSession, df: DataFrame, name: str, partition_cols: list[str],
            labels: dict | None, description: str | None, location: str | None = None) -> None:
    if location:
        df.write.partitionBy(*partition_cols).saveAsTable(name, format="parquet", path=location)
        if labels:
            _set_labels(spark, name, labels)
    else:
        writer = df.writeTo(name).using("parquet")
        if partition_cols:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_cols])
        for key, value in (labels or {}).items():
            writer = writer.tableProperty(str(key), str(value))
        writer.create()
    if description:
        spark.sql(f"COMMENT ON TABLE {name} IS {quoted(description)}")


def _swap_in(spark: SparkSession, staging: str, name: str, partitioned: bool) -> None:
    if table_exists(spark, name):
        old = f"{name}__old_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
        try:
            spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        except Exception:
            spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
            raise
        spark.sql(f"DROP TABLE {old}")
    else:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def replace_table(spark: SparkSession, df: DataFrame, name: str,
                  partition_cols: list[str] | None = None, labels: dict | None = None,
                  description: str | None = None) -> None:
    """Replace a table's rows and schema as a whole: write a staging table under a name
    of its own, then swap it in.  If the write fails or is stopped at any point the earlier
    table is untouched, and the next call carries on from there.

    Files that a stopped job left in the table's folder are not touched either: the new
    table then gets a folder of its own."""
    restore_table(spark, name)
    staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
    own_folder = table_exists(spark, name) and spark.catalog.getTable(name).tableType == "MANAGED"
    taken = None if own_folder else _left_over(spark, name)
    location = f"{taken}-{uuid.uuid4().hex[:8]}" if taken else None
    try:
        _create(spark, df, staging, partition_cols or [], labels, description, location)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    _swap_in(spark, staging, name, bool(partition_cols))


def prepare_rows(df: DataFrame, spec: dict, name: str = "table",
                 loaded_at=None) -> tuple[DataFrame, list[str]]:
    """Conform rows to a table spec and add partition columns, laid out for writing."""
    fields = spec["schema"]
    rows = require_not_null(conform(df, fields), fields, name)
    rows, partition_cols = with_partition_columns(rows, spec, loaded_at)
    return lay_out(rows, partition_cols, list(spec.get("clustering") or [])), partition_cols


def write_table(spark: SparkSession, df: DataFrame, name: str, spec: dict,
                mode: str = "replace", loaded_at=None) -> None:
    """Write rows under a table spec.

    ``mode`` is ``"replace"`` (staged full replacement), ``"append"`` or
    ``"overwrite_partitions"`` (replace only the partitions the rows fall in).
    The table is created with the spec's labels and description if absent.
    """
    rows, partition_cols = prepare_rows(df, spec, name, loaded_at)
    if mode == "replace" or not table_exists(spark, name):
        replace_table(spark, rows, name, partition_cols, with_clustering(spec.get("labels"), spec.get("clustering")),
                      spec.get("description"))
        return
    ordered = rows.select(*spark.table(name).columns)
    if mode == "append":
        ordered.write.insertInto(name)
    elif mode == "overwrite_partitions":
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            ordered.write.mode("overwrite").insertInto(name)
        finally:
            spark.conf.set(key, previous)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def read_declared(spark: SparkSession, name: str) -> DataFrame:
    """A declared table's rows without the derived partition columns."""
    df = spark.table(name)
    return df.drop(*[c for c in (PARTITION_DAY, RANGE_KIND, RANGE_START) if c in df.columns])


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The derived columns that a declared table is partitioned by."""
    return [c for c in spark.table(name).columns if c in (PARTITION_DAY, RANGE_KIND, RANGE_START)]


def table_properties(spark: SparkSession, name: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


# ------------------------------------------------------------------- evolution

def with_clustering(labels: dict | None, clustering: list | None) -> dict:
    """Labels with the note of the clustering key, if there is one."""
    return {**(labels or {}), **({CLUSTERED_BY: ",".join(clustering)} if clustering else {})}


def evolved_type(stored: T.DataType, field: dict, path: str, added: list[str]) -> T.DataType:
    """The stored type with the fields that the declared ``field`` adds inside its records, whose paths
    go to ``added``.  Dropped fields, changed types and new REQUIRED fields are refused at any depth."""
    declared = field_type(field)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return T.ArrayType(evolved_type(stored.elementType, {**field, "mode": "NULLABLE"}, path, added), True)
    if not (isinstance(declared, T.StructType) and isinstance(stored, T.StructType)):
        if declared.simpleString().lower() != stored.simpleString().lower():
            raise SpecError(f"{path} would change from {stored.simpleString()} to {declared.simpleString()}")
        return stored
    return T.StructType(evolved_fields(stored.fields, field["fields"], f"{path}.", added))


def evolved_fields(stored: list[T.StructField], fields: list[dict], prefix: str, added: list[str]) -> list[T.StructField]:
    """The stored fields as the declared ones would have them, in declared order."""
    current = {f.name.lower(): f for f in stored}
    dropped = set(current) - {f["name"].lower() for f in fields}
    if dropped:
        raise SpecError(f"{', '.join(prefix + current[c].name for c in sorted(dropped))} would be dropped")
    found = []
    for field in fields:
        path, old = prefix + field["name"], current.get(field["name"].lower())
        if old is not None:
            found.append(T.StructField(old.name, evolved_type(old.dataType, field, path, added), True, old.metadata))
            continue
        if str(field.get("mode", "")).upper() == "REQUIRED":
            raise SpecError(f"{path} would be a new REQUIRED field")
        added.append(path)
        found.append(struct_type([{**field, "mode": field.get("mode", "NULLABLE")}]).fields[0])
    return found


def evolve_table(spark: SparkSession, name: str, spec: dict) -> list[str]:
    """Apply a new definition to a table that holds rows, without losing them.

    New NULLABLE fields are added at any depth; labels, the description and the clustering
    key change only where the new ones are non-empty and different; partitioning never
    changes.  Dropping a field, changing a type or adding a REQUIRED field is refused before
    anything is changed.  Returns the paths of the added fields.

    New columns alone are a change in the catalog.  New fields inside records and another
    clustering key store the rows anew, as :func:`replace_table` does.
    """
    table, added = spark.table(name), []
    partition_cols = partition_columns(spark, name)
    stored = [f for f in table.schema.fields if f.name not in partition_cols]
    try:
        fields = evolved_fields(stored, spec["schema"], "", added)
    except SpecError as problem:
        raise SpecError(f"{name} can't have the new definition: {problem}") from None
    properties, clustering = table_properties(spark, name), list(spec.get("clustering") or [])
    labels = with_clustering(spec.get("labels"), clustering)
    labels = {str(k): str(v) for k, v in labels.items() if properties.get(str(k)) != str(v)}
    description = spark.catalog.getTable(name).description
    new_description = spec.get("description") or description
    if CLUSTERED_BY in labels or any("." in path for path in added):
        own = {k: v for k, v in properties.items() if k not in ("transient_lastDdlTime", "location") and not k.startswith("spark.")}
        order = clustering or [c for c in properties.get(CLUSTERED_BY, "").split(",") if c]
        rows = table.select(*[
            (conform_column(F.col(f.name), f.dataType, table.schema[f.name].dataType) if f.name in table.columns
             else F.lit(None).cast(f.dataType)).alias(f.name, metadata=f.metadata) for f in fields], *partition_cols)
        replace_table(spark, lay_out(rows, partition_cols, order), name, partition_cols, {**own, **labels}, new_description)
        return added
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            + (f" COMMENT {quoted(f.metadata['comment'])}" if f.metadata.get("comment") else "")
                            for f in fields if f.name in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    if labels:
        _set_labels(spark, name, labels)
    if new_description != description:
        spark.sql(f"COMMENT ON TABLE {name} IS {quoted(new_description)}")
    return added


# ---------------------------------------------------------------------- expiry

def partition_end(start: _dt.date | _dt.datetime, unit: str) -> _dt.datetime:
    """When the hour, day, month or year that begins at ``start`` is over (UTC)."""
    if not isinstance(start, _dt.datetime):
        start = _dt.datetime.combine(start, _dt.time())
    start = start.replace(tzinfo=_dt.timezone.utc)
    if unit == "YEAR":
        return start.replace(year=start.year + 1)
    if unit == "MONTH":
        return start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    return start + _dt.timedelta(**{"DAY": {"days": 1}, "HOUR": {"hours": 1}}[unit])


def expired_days(days: list, as_of: _dt.datetime, expiration_ms: int, unit: str = "DAY") -> list:
    """Partitions whose end plus the retention is at or before ``as_of`` (UTC)."""
    keep_for = _dt.timedelta(milliseconds=expiration_ms)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return [day for day in days if partition_end(day, unit) + keep_for <= as_of]


def expire_partitions(spark: SparkSession, name: str, as_of: _dt.datetime,
                      expiration_ms: int, unit: str = "DAY") -> list:
    """Drop the time partitions of a table that are past their retention.  ``unit`` is
    the definition's: HOUR, DAY, MONTH or YEAR.

    Only the partition list (one entry per partition, catalog metadata) reaches the
    driver; dropping a partition of a managed table removes its files.
    """
    listed = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    days = []
    for entry in listed:
        key, _, value = entry.partition("=")
        if key == PARTITION_DAY and value and value != "__HIVE_DEFAULT_PARTITION__":
            kind = _dt.datetime if unit == "HOUR" else _dt.date
            days.append(kind.fromisoformat(unquote(value)))
    gone = expired_days(days, as_of, expiration_ms, unit)
    if gone:
        kind = "TIMESTAMP" if unit == "HOUR" else "DATE"
        specs = ", ".join(f"PARTITION ({PARTITION_DAY} = {kind}'{d}')" for d in gone)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    return gone


def read_time_range(spark: SparkSession, name: str, field: str, start: _dt.datetime,
                    end: _dt.datetime) -> DataFrame:
    """Rows of a day-partitioned table with ``start <= field < end``.  The same
    range is stated on the day partition column, so only the days in range are
    read (a filter on the source column alone does not prune partitions)."""
    utc = _dt.timezone.utc
    first = (start.astimezone(utc) if start.tzinfo else start).date()
    last = (end.astimezone(utc) if end.tzinfo else end).date()
    return (spark.table(name)
            .where((F.col(PARTITION_DAY) >= F.lit(first)) & (F.col(PARTITION_DAY) <= F.lit(last)))
            .where((F.col(field) >= F.lit(start)) & (F.col(field) < F.lit(end)))
            .drop(PARTITION_DAY))


def first_retained_day(as_of: _dt.datetime, expiration_ms: int, unit: str = "DAY") -> _dt.date | _dt.datetime:
    """The first partition still within retention at ``as_of`` (UTC): the one that the
    moment ``as_of`` less the retention falls in has not ended before it."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    moment = as_of.astimezone(_dt.timezone.utc) - _dt.timedelta(milliseconds=expiration_ms)
    if unit == "HOUR":
        return moment.replace(minute=0, second=0, microsecond=0)
    return {"DAY": moment, "MONTH": moment.replace(day=1), "YEAR": moment.replace(month=1, day=1)}[unit].date()


def read_retained(spark: SparkSession, name: str, as_of: _dt.datetime,
                  expiration_ms: int, unit: str = "DAY") -> DataFrame:
    """Rows of a time-partitioned table whose partition is still within its retention
    at ``as_of``: expired ones are skipped on read even before they are dropped."""
    return (spark.table(name)
            .where(F.col(PARTITION_DAY) >= F.lit(first_retained_day(as_of, expiration_ms, unit)))
            .drop(PARTITION_DAY))


# ----------------------------------------------------------------------- views

@contextmanager
def using_database(spark: SparkSession, database: str | None) -> Iterator[None]:
    """Unqualified names mean tables of ``database``, if given, within the block."""
    previous = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def publish_view(spark: SparkSession, name: str, sql: str, labels: dict | None = None,
                 description: str | None = None, database: str | None = None) -> None:
    """Create a view, or replace the query of an existing one keeping its labels
    and description.  Unqualified names in ``sql`` resolve in ``database``.  The view
    follows the tables it reads: ``SELECT *`` has the columns they have when it is read."""
    with using_database(spark, database):
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER VIEW {name} AS {sql}")
        else:
            comment = f" COMMENT {quoted(description)}" if description else ""
            props = ""
            if labels:
                props = " TBLPROPERTIES (" + ", ".join(
                    f"{quoted(k)} = {quoted(v)}" for k, v in labels.items()) + ")"
            spark.sql(f"CREATE VIEW {name}{comment}{props} WITH SCHEMA EVOLUTION AS {sql}")
            return
    if labels:
        props = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in labels.items())
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({props})")
    if description and description != spark.catalog.getTable(name).description:
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ('comment' = {quoted(description)})")
