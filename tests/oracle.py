"""Comparing a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("claim_lines", "prior_findings", "excluded_claims", "extract_files", "table_specs",
          "session_log", "claim_json")


def cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return cell(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, cell(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(cell(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def spark_rows(df):
    return sorted((tuple(cell(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(cell(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
