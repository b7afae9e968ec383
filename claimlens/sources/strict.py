"""Loading rows under a definition with REQUIRED fields at any depth, setting aside those that break one.

Where :func:`declared.write_table` refuses a whole load for one NULL, a strict load splits it: rows that
break no REQUIRED field become the table, the others go as they came into the table beside it, with the
fields they break.  No row is in both, and loading the same rows again gives the same two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.required import broken_fields
from claimlens.sources.declared import conform, replace_table, write_table


def set_aside_table(name: str) -> str:
    return f"{name}__set_aside"


def load_strict(spark: SparkSession, rows: DataFrame, name: str, spec: dict, key: str, original: list[str]) -> DataFrame:
    """Write ``rows`` under ``spec`` into ``name``, and those that break a REQUIRED field into the table beside it:
    their ``key``, the columns ``original`` as they came, and ``broken``, an array of (path, nulls).

    The rows set aside are written first and read only what the checks need, so their columns are worked out
    twice but never stored in between.  Returns one row for each of them and field broken: key, path and nulls.
    """
    declared = [f["name"] for f in spec["schema"]]
    checked = conform(rows, spec["schema"], keep=original).withColumn("broken", broken_fields(spec["schema"]))
    aside = set_aside_table(name)
    replace_table(spark, checked.where(F.size("broken") > 0).select(key, *original, "broken"), aside)
    write_table(spark, checked.where(F.size("broken") == 0).select(*declared), name, spec)
    return spark.table(aside).select(key, F.explode("broken").alias("field")).select(key, "field.path", "field.nulls")
