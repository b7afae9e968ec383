"""Tables that belong together and are replaced together.

Each release stores all its tables under names of its own.  A view in the same database lists the tables of the
current release; replacing that view is the one change that readers see.  So a reader gets all tables of one release,
no table is ever missing, and what was opened before stays readable.  A release that fails or stops on the way is
never listed.  Earlier releases stay until their tables are dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.declared import quoted

CURRENT = "current_release"


def publish_release(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Store ``tables`` and make them the current release of ``database``."""
    release = uuid.uuid4().hex[:12]
    stored = {name: f"{name}__{release}" for name in tables}
    try:
        for name, rows in tables.items():
            rows.write.saveAsTable(f"{database}.{stored[name]}", format="parquet")
    except Exception:
        for table in stored.values():
            spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        raise
    listed = ", ".join(f"({quoted(name)}, {quoted(table)})" for name, table in stored.items())
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{CURRENT} AS SELECT * FROM VALUES {listed} AS t(name, stored_as)")


def read_release(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """All tables of the current release, which they go on showing when a later one takes over."""
    return {name: spark.table(f"{database}.{table}") for name, table in spark.table(f"{database}.{CURRENT}").collect()}
