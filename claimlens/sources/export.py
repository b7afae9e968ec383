"""Exporting results as CSV with a header, written by the executors.

The result is first written whole to a fresh folder under the session's
checkpoint folder; only when that succeeded is it copied over the export
folder with Spark's overwrite mode.  A failure while computing the result
therefore leaves the earlier export in place, and a rerun after a stop during
the copy replaces the export whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimlens.session import new_work_dir

# Writer and reader options that keep spaces and quote values holding the
# separator, quotes or line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def export_folder(folder: str, view_name: str) -> str:
    return f"{folder.rstrip('/')}/result_{view_name}"


def _remove_own(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def export_csv(df: DataFrame, folder: str, view_name: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header to ``<folder>/result_<view_name>``,
    replacing any earlier export there.  Returns the export folder."""
    spark = df.sparkSession
    staging = new_work_dir(spark, f"export-{view_name}") + "/rows"
    df.write.options(**CSV_OPTIONS).mode("error").csv(staging)
    staged = spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(staging)
    if single_file:
        staged = staged.coalesce(1)
    target = export_folder(folder, view_name)
    staged.write.options(**CSV_OPTIONS).mode("overwrite").csv(target)
    _remove_own(spark, staging)
    return target


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back by header with the given types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)
