"""Typed tables from JSON documents whose fields nobody declared.

The types come from all documents (:mod:`claimlens.operators.schema_infer`); the conversion is generated from them as
one built-in expression for each field, so documents with any field names are landed by the same code:

* a field's column has its name, with ``_`` for what isn't a letter or digit and a number behind it if that is taken;
* objects are structs, lists arrays; an object with only digit keys is a list of key and value in the keys' order;
* a field seen both as text and as a number, or with different shapes, is text;
* numbers that may be too long for a bigint or a double, as where whole ones and fractions mix, stay decimals.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.schema_infer import entry_value_type, is_digit_keyed, merged_fields, scalar_name

VALUES = "array<struct<path:string,place:array<bigint>,value:string>>"
STORED = {"INTEGER": "bigint", "FLOAT": "double", "BOOLEAN": "boolean", "STRING": "string"}
#: as many decimals as a double can have, without needless zeros
PLAIN_NUMBER = "0." + "#" * 340


def column_names(names: list[str], taken: list[str] = ()) -> dict[str, str]:
    """A column name for each field name; no two differ only in case."""
    found, used = {}, {name.lower() for name in taken}
    for name in names:
        column = base = re.sub(r"\W", "_", name) or "_"
        number = 1
        while column.lower() in used:
            number += 1
            column = f"{base}_{number}"
        used.add(column.lower())
        found[name] = column
    return found


def plain_number(number: Column) -> Column:
    return F.call_function("format_number", number, F.lit(PLAIN_NUMBER))


def member(value: Column, name: str) -> Column:
    """A field of a variant object.  Names that a path can't hold are looked up in a map."""
    if not name or re.search(r'["?]', name):
        return F.try_variant_get(value, "$", "map<string,variant>")[name]
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def typed_scalar(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.VariantType):
        return F.when(F.schema_of_variant(value) == "DOUBLE", plain_number(F.try_variant_get(value, "$", "double"))
                      ).otherwise(F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, T.DecimalType) and dtype.precision > (15 if dtype.scale else 18):
        return F.try_variant_get(value, "$", dtype.simpleString())
    return F.try_variant_get(value, "$", STORED[scalar_name(dtype)])


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A variant as the type inferred for it; JSON's null is NULL."""
    if isinstance(dtype, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: typed_value(x, dtype.elementType))
    if is_digit_keyed(dtype):
        kind = entry_value_type(dtype)

        def sortable(entry: Column) -> Column:
            digits = F.ltrim(entry["key"], F.lit("0"))
            return F.struct(F.length(digits).alias("length"), digits.alias("digits"), entry["key"].alias("key"),
                            typed_value(entry["value"], kind).alias("value"))

        entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        return F.transform(F.array_sort(F.transform(entries, sortable)),
                           lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    if isinstance(dtype, T.StructType):
        columns = column_names(dtype.names)
        return F.when(value.isNotNull() & ~F.is_variant_null(value), F.struct(*[
            typed_value(member(value, f.name), f.dataType).alias(columns[f.name]) for f in dtype.fields]))
    return typed_scalar(value, dtype)


def typed_records(docs: DataFrame, fields: dict[str, T.DataType], body: str = "body", keep: list[str] = ()) -> DataFrame:
    """The columns ``keep`` of ``docs`` and one typed column for each of ``fields``."""
    columns = column_names(list(fields), keep)
    parsed = docs.select(*keep, F.parse_json(body).alias("_document"))
    return parsed.select(*keep, *[typed_value(member(F.col("_document"), name), dtype).alias(columns[name])
                                  for name, dtype in fields.items()])


def normalize_records(docs: DataFrame, body: str = "body", keep: list[str] = ()) -> DataFrame:
    """JSON documents with any fields as typed columns, behind the columns ``keep``."""
    return typed_records(docs, merged_fields(docs, body), body, keep)


def values_within(value: Column, dtype: T.DataType, path: str, place: Column) -> Column:
    """All text, numbers and booleans in a typed value, each with its path and its positions in the lists around it."""
    none = F.array().cast(VALUES)

    def at(position: Column) -> Column:
        return F.concat(place, F.array((position + 1).cast("bigint")))

    def found(text: Column, where: str, spot: Column) -> Column:
        return F.array(F.struct(F.lit(where).alias("path"), spot.alias("place"), text.alias("value"))).cast(VALUES)

    if isinstance(dtype, T.ArrayType):
        inner = F.transform(value, lambda x, k: values_within(x, dtype.elementType, path, at(k)))
        return F.coalesce(F.flatten(inner), none)
    if is_digit_keyed(dtype):
        kind = entry_value_type(dtype)
        inner = F.transform(value, lambda e, k: F.concat(
            found(e["key"], f"{path}.key", at(k)), values_within(e["value"], kind, f"{path}.value", at(k))))
        return F.coalesce(F.flatten(inner), none)
    if isinstance(dtype, T.StructType):
        columns = column_names(dtype.names)
        return F.concat(*[values_within(value[columns[f.name]], f.dataType, f"{path}.{f.name}", place) for f in dtype.fields])
    text = plain_number(value) if scalar_name(dtype) in ("INTEGER", "FLOAT") else value.cast("string")
    return F.when(value.isNotNull(), found(text, path, place)).otherwise(none)


def record_values(records: DataFrame, fields: dict[str, T.DataType], keep: list[str]) -> DataFrame:
    """One row for each text, number and boolean of :func:`typed_records`: ``keep``, path, place and value as text."""
    columns = column_names(list(fields), keep)
    outside = F.array().cast("array<bigint>")
    values = [values_within(F.col(columns[name]), dtype, name, outside) for name, dtype in fields.items()]
    every = F.concat(*values) if values else F.array().cast(VALUES)
    return records.select(*keep, F.explode(every).alias("v")).select(*keep, "v.path", "v.place", "v.value")
