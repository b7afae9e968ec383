"""Declared column types and how they map to Spark types.

Definitions use the warehouse type names below.  ``INTEGER`` is 64-bit,
``FLOAT`` is a double and ``NUMERIC`` keeps nine decimal places so money
stays exact.  A ``RECORD`` has child fields; mode ``REPEATED`` makes a list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared scalar type names and their Spark types.
SCALAR_TYPES = {
    "STRING": T.StringType(),
    "BYTES": T.BinaryType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "BOOLEAN": T.BooleanType(),
    "DATETIME": T.TimestampNTZType(),
    "DATE": T.DateType(),
    "TIME": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}

KNOWN_TYPES = tuple(SCALAR_TYPES) + ("RECORD",)


class SpecError(ValueError):
    """A definition that cannot be applied."""


def field_type(field: dict) -> T.DataType:
    """Spark type of one declared field (``{name, type, mode?, fields?}``)."""
    kind = str(field.get("type", "")).upper()
    if kind == "RECORD":
        children = field.get("fields") or []
        if not children:
            raise SpecError(f"RECORD field {field.get('name')!r} has no fields")
        base: T.DataType = struct_type(children)
    elif kind in SCALAR_TYPES:
        base = SCALAR_TYPES[kind]
    else:
        raise SpecError(f"field {field.get('name')!r} has unknown type {field.get('type')!r}")
    if str(field.get("mode", "NULLABLE")).upper() == "REPEATED":
        return T.ArrayType(base, True)
    return base


def struct_type(fields: list[dict], with_comments: bool = True) -> T.StructType:
    """StructType of a field list; descriptions become column comments."""
    out = []
    for f in fields:
        meta = {"comment": f["description"]} if with_comments and f.get("description") else {}
        required = str(f.get("mode", "NULLABLE")).upper() == "REQUIRED"
        out.append(T.StructField(f["name"], field_type(f), not required, meta))
    return T.StructType(out)


def flat_schema(columns: dict) -> T.StructType:
    """StructType of a flat ``{column: TYPE}`` schema; key order is column order."""
    return T.StructType([T.StructField(name, SCALAR_TYPES[str(kind).upper()], True)
                         for name, kind in columns.items()])
