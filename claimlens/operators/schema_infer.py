"""Infer the field paths, types and modes of nested JSON records.

The merge over all rows is Spark's: each document's top-level fields are
exploded with ``variant_explode`` and ``schema_of_variant_agg`` merges the
types of every value of a field across all rows (partial aggregation, so the
work is spread over the executors and only one small schema per top-level
field reaches the driver).  The driver then walks those merged schemas into
``(path, type, mode)`` rows:

* objects are ``RECORD``; lists are ``REPEATED`` and add no path segment;
* whole numbers are ``INTEGER``, numbers with a fraction ``FLOAT`` (an
  INTEGER/FLOAT mix is FLOAT), text ``STRING``, booleans ``BOOLEAN``; a field
  seen both as text and as a number, or only as null, is ``STRING``;
* an empty list never seen filled is ``REPEATED RECORD``;
* an object whose keys are all digits (``{}`` included) is a list in
  disguise: ``REPEATED RECORD`` with children ``key`` (STRING) and ``value``
  (the merged type of its values).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DIGITS = re.compile(r"^[0-9]+$")


def merged_field_types(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per top-level field: its name and merged variant schema text."""
    spark = docs.sparkSession
    return spark.sql(
        "SELECT v.key AS field, schema_of_variant_agg(v.value) AS schema "
        f"FROM {{docs}}, LATERAL variant_explode(parse_json(`{body}`)) v GROUP BY v.key",
        docs=docs)


def _spark_type(spark: SparkSession, text: str) -> T.DataType:
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(re.sub(r"\bOBJECT<", "STRUCT<", text))


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """Merge two inferred types the way values of one field combine."""
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType) or a == b:
        return a
    numeric = (T.LongType, T.DecimalType, T.DoubleType, T.FloatType, T.IntegerType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = merge_types(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(n, t) for n, t in fields.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType))
    return T.VariantType()


def scalar_name(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "INTEGER"
    if isinstance(dtype, T.DecimalType):
        return "INTEGER" if dtype.scale == 0 else "FLOAT"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "FLOAT"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    return "STRING"


def is_digit_keyed(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StructType) and all(_DIGITS.match(f.name) for f in dtype.fields)


def entry_value_type(dtype: T.StructType) -> T.DataType:
    """What the values of a digit-keyed object have in common."""
    value: T.DataType = T.NullType()
    for f in dtype.fields:
        value = merge_types(value, f.dataType)
    return value


def _walk(path: str, dtype: T.DataType, repeated: bool, out: dict) -> None:
    mode = "REPEATED" if repeated else "NULLABLE"
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if isinstance(element, T.NullType):
            out[path] = ("RECORD", "REPEATED")
        else:
            _walk(path, element, True, out)
        return
    if is_digit_keyed(dtype):
        out[path] = ("RECORD", "REPEATED")
        out[f"{path}.key"] = ("STRING", "NULLABLE")
        _walk(f"{path}.value", entry_value_type(dtype), False, out)
        return
    if isinstance(dtype, T.StructType):
        out[path] = ("RECORD", mode)
        for f in dtype.fields:
            _walk(f"{path}.{f.name}", f.dataType, False, out)
        return
    out[path] = (scalar_name(dtype), mode)


def merged_fields(docs: DataFrame, body: str = "body") -> dict[str, T.DataType]:
    """Each top-level field of the JSON documents in ``body`` with the type that all its values have in common."""
    return {row["field"]: _spark_type(docs.sparkSession, row["schema"])
            for row in merged_field_types(docs, body).orderBy("field").collect()}


def infer_fields(docs: DataFrame, body: str = "body") -> DataFrame:
    """``(path, type, mode)`` of every field of the JSON documents in ``body``."""
    spark = docs.sparkSession
    out: dict = {}
    for field, dtype in merged_fields(docs, body).items():
        _walk(field, dtype, False, out)
    rows = [(p, t, m) for p, (t, m) in sorted(out.items())]
    return spark.createDataFrame(rows, "path string, type string, mode string")
