"""Running users' SQL and stored routines over the loaded tables.

A routine is a SQL body with named, typed arguments.  Arguments become
session variables of the declared types, set through parameter markers (never
pasted into the text), so the body refers to them by name; the variables are
resolved when the body is analysed and dropped afterwards.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.types import SCALAR_TYPES
from claimlens.session import new_database
from claimlens.sources.declared import replace_table, table_exists, using_database
from claimlens.sources.specs import load_spec
from claimlens.sources.tables import read_table


class SqlRunError(RuntimeError):
    """A statement that Spark could not analyse or run."""


@contextmanager
def visible_tables(spark: SparkSession, tables: dict[str, DataFrame] | None) -> Iterator[None]:
    """The tables are temporary views within the block, so they never shadow catalog tables of the same name later."""
    created = []
    try:
        for name, df in (tables or {}).items():
            if spark.catalog.tableExists(name) and name in {
                    t.name for t in spark.catalog.listTables() if t.isTemporary}:
                raise SqlRunError(f"a temporary view named {name} already exists")
            df.createTempView(name)
            created.append(name)
        yield
    finally:
        for name in created:
            spark.catalog.dropTempView(name)


@contextmanager
def routine_arguments(spark: SparkSession, spec: dict, arguments: dict) -> Iterator[None]:
    """The arguments are session variables of their declared types within the block."""
    declared = {a["name"]: a for a in spec.get("arguments", [])}
    missing = set(declared) - set(arguments)
    unknown = set(arguments) - set(declared)
    if missing or unknown:
        raise SqlRunError(f"routine arguments: missing {sorted(missing)}, unknown {sorted(unknown)}")
    names = []
    try:
        for name, arg in declared.items():
            dtype = SCALAR_TYPES[str(arg["type"]).upper()].simpleString()
            spark.sql(f"DECLARE OR REPLACE VARIABLE `{name}` {dtype}")
            names.append(name)
            spark.sql(f"SET VAR `{name}` = CAST(:value AS {dtype})",
                      args={"value": arguments[name]})
        yield
    finally:
        for name in names:
            spark.sql(f"DROP TEMPORARY VARIABLE IF EXISTS `{name}`")


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Run SQL text over the given tables; raise ``SqlRunError`` naming the
    statement if Spark rejects it.  The result stays lazy."""
    with visible_tables(spark, tables):
        try:
            return spark.sql(text, args=args)
        except AnalysisException as exc:
            raise SqlRunError(f"SQL failed: {exc}\n{text}") from exc


def run_routine(spark: SparkSession, spec: dict, tables: dict[str, DataFrame] | None = None,
                **arguments) -> DataFrame:
    """Run a routine spec (``body`` and typed ``arguments``) with named values."""
    with routine_arguments(spark, spec, arguments):
        return run_sql(spark, spec["body"], tables)


def store_routine(spark: SparkSession, table: str, name: str, spec: dict) -> None:
    """Keep a routine in ``table`` (spec_name, spec_json), in place of an earlier one of that name."""
    routine = spark.createDataFrame([(name, json.dumps(spec))], "spec_name string, spec_json string")
    if table_exists(spark, table):
        routine = routine.unionByName(spark.table(table).where(F.col("spec_name") != name))
    replace_table(spark, routine, table)


def run_script(spark: SparkSession, spec: dict, database: str, tables: dict[str, DataFrame] | None = None,
               **arguments) -> DataFrame:
    """Run a routine whose body is a script of several statements, ``BEGIN`` to ``END``, in ``database``.

    The script writes its result to the table that the spec names as ``result``, so the rows never pass the driver.
    The first statement that fails ends the call with an error.
    """
    with using_database(spark, database), visible_tables(spark, tables), routine_arguments(spark, spec, arguments):
        try:
            spark.sql(spec["body"])
        except PySparkException as problem:
            raise SqlRunError(f"a statement of the routine failed: {problem}") from problem
    return spark.table(f"{database}.{spec['result']}")


# ---------------------------------------------------------------- stored queries

PAID_BY_PROGRAM_SQL = """
SELECT ProgramName, LineStatus, COUNT(*) AS lines, SUM(LinePaid) AS paid
FROM claim_lines
GROUP BY ProgramName, LineStatus
"""


# The same total written directly, as a reference for the routine's result.
MEMBER_PAID_BETWEEN_SQL = """
SELECT MemberID, SUM(LinePaid) AS paid FROM claim_lines
WHERE MemberID = 'MH00000001' AND ServiceBeginDate >= DATE '2024-01-01'
  AND ServiceBeginDate < DATE '2025-01-01'
GROUP BY MemberID
"""


def sql_run(spark: SparkSession, folder: str) -> DataFrame:
    """A user's SQL (paid lines and amounts per programme and line status) run
    over the claim tables."""
    tables = {n: read_table(spark, folder, n)
              for n in ("claim_lines", "prior_findings", "excluded_claims")}
    return run_sql(spark, PAID_BY_PROGRAM_SQL, tables)


def routine_run(spark: SparkSession, folder: str) -> DataFrame:
    """The stored routine summing a member's paid lines between two days."""
    spec = load_spec(read_table(spark, folder, "table_specs"), "member_paid_between")
    return run_routine(spark, spec, {"claim_lines": read_table(spark, folder, "claim_lines")},
                       member_id="MH00000001", from_day=_dt.date(2024, 1, 1),
                       to_day=_dt.date(2025, 1, 1))


# Lines paid far above what their service code usually costs.  Amounts are compared as sums,
# since a rounded average would misjudge lines right at the limit.
PRICE_OUTLIERS = {
    "arguments": [{"name": "from_day", "type": "DATE"}, {"name": "to_day", "type": "DATE"},
                  {"name": "factor", "type": "NUMERIC"}],
    "result": "price_outliers",
    "body": """
BEGIN
  IF NOT coalesce(to_day > from_day AND factor > 0, FALSE) THEN
    SELECT raise_error('to_day must be after from_day, and factor above 0');
  END IF;
  DROP TABLE IF EXISTS paid_services;
  CREATE TABLE paid_services USING parquet AS
    SELECT HCPC_CODE, LinePaid
    FROM (SELECT DISTINCT * FROM claim_lines
          WHERE ServiceBeginDate >= from_day AND ServiceBeginDate < to_day AND LinePaid > 0 AND HCPC_CODE IS NOT NULL);
  DROP TABLE IF EXISTS usual_payments;
  CREATE TABLE usual_payments USING parquet AS
    SELECT HCPC_CODE, count(*) AS lines, sum(LinePaid) AS paid FROM paid_services GROUP BY HCPC_CODE;
  DROP TABLE IF EXISTS price_outliers;
  CREATE TABLE price_outliers USING parquet AS
    SELECT HCPC_CODE, any_value(u.lines) AS lines, any_value(CAST(u.paid AS DOUBLE) / u.lines) AS usual,
           count(*) AS outliers, CAST(sum(LinePaid) AS DECIMAL(38, 9)) AS outlier_paid
    FROM paid_services JOIN usual_payments u USING (HCPC_CODE)
    WHERE LinePaid * u.lines > factor * u.paid
    GROUP BY HCPC_CODE;
END""",
}

# The same outliers in one statement for DuckDB, with the arguments of the stored query.
PRICE_OUTLIERS_SQL = """
WITH paid AS (
  SELECT HCPC_CODE, LinePaid FROM (SELECT DISTINCT * FROM claim_lines)
  WHERE ServiceBeginDate >= DATE '2025-01-01' AND ServiceBeginDate < DATE '2026-01-01'
    AND LinePaid > 0 AND HCPC_CODE IS NOT NULL),
judged AS (
  SELECT *, COUNT(*) OVER (PARTITION BY HCPC_CODE) AS lines, SUM(LinePaid) OVER (PARTITION BY HCPC_CODE) AS total
  FROM paid)
SELECT HCPC_CODE, MAX(lines) AS lines, CAST(MAX(total) AS DOUBLE) / MAX(lines) AS usual, COUNT(*) AS outliers,
       SUM(LinePaid) AS outlier_paid
FROM judged WHERE LinePaid * lines > 3 * total GROUP BY HCPC_CODE
"""


def routine_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Service codes with lines of 2025 paid at more than three times their average, by a stored routine."""
    database = new_database(spark, "routines")
    store_routine(spark, f"{database}.routines", "price_outliers", PRICE_OUTLIERS)
    spec = load_spec(spark.table(f"{database}.routines"), "price_outliers")
    return run_script(spark, spec, database, {"claim_lines": read_table(spark, folder, "claim_lines")},
                      from_day=_dt.date(2025, 1, 1), to_day=_dt.date(2026, 1, 1), factor=Decimal(3))
