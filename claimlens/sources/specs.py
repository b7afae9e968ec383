"""Declared definitions (specs) of tables, views and routines.

A spec is a JSON document.  A *table* spec has ``schema`` (a field list, or a
flat ``{column: TYPE}`` map for CSV extracts) and optionally ``partition``,
``clustering``, ``labels`` and ``description``; a *view* spec has
``view_query``; a *routine* spec has ``body`` and ``arguments``.

Specs are small, fixed metadata.  ``load_spec`` fetches one definition to the
driver, where DDL is issued; validation of a whole spec table runs on the
executors with ``mapInPandas``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.types import KNOWN_TYPES, SpecError


def spec_kind(spec: dict) -> str | None:
    """'view', 'routine' or 'table' by the keys the definition has."""
    if not isinstance(spec, dict):
        return None
    if "view_query" in spec:
        return "view"
    if "body" in spec:
        return "routine"
    if "schema" in spec:
        return "table"
    return None


def load_spec(specs: DataFrame, name: str) -> dict:
    """The parsed definition named ``name`` from a (spec_name, spec_json) table."""
    rows = specs.where(F.col("spec_name") == name).select("spec_json").limit(2).collect()
    if len(rows) != 1:
        raise SpecError(f"expected one spec named {name!r}, found {len(rows)}")
    return json.loads(rows[0][0])


def partition_of(spec: dict) -> dict | None:
    """Normalised partitioning: ``{"kind": "time", "unit", "field", "expiration_ms"}``
    or ``{"kind": "range", "field", "start", "end", "interval"}``; None if absent."""
    part = spec.get("partition")
    if not part:
        return None
    definition = part.get("definition", {})
    if part.get("type") == "range" or "range" in definition:
        rng = definition["range"]
        return {"kind": "range", "field": definition["field"], "start": int(rng["start"]),
                "end": int(rng["end"]), "interval": int(rng["interval"])}
    expiration = definition.get("expirationMs")
    return {"kind": "time", "unit": str(definition.get("type", "DAY")).upper(),
            "field": definition.get("field"),
            "expiration_ms": int(expiration) if expiration not in (None, "") else None}


def _field_problems(fields, path=""):
    for f in fields or []:
        name = f"{path}{f.get('name')}"
        kind = str(f.get("type", "")).upper()
        if kind not in KNOWN_TYPES:
            yield f"field {name} has unknown type {f.get('type')!r}"
        if kind == "RECORD":
            if not f.get("fields"):
                yield f"RECORD field {name} has no fields"
            yield from _field_problems(f.get("fields"), name + ".")


def check_spec(text: str) -> tuple[str | None, bool, str | None]:
    """(kind, valid, reason) for one definition's JSON text."""
    try:
        spec = json.loads(text)
    except (TypeError, ValueError) as exc:
        return None, False, f"not valid JSON: {exc}"
    kind = spec_kind(spec)
    if kind is None:
        return None, False, "has neither schema, view_query nor body"
    problems = []
    if kind == "table":
        schema = spec["schema"]
        if isinstance(schema, dict):
            problems += [f"column {k} has unknown type {v!r}" for k, v in schema.items()
                         if str(v).upper() not in KNOWN_TYPES]
            names = set(schema)
        else:
            problems += list(_field_problems(schema))
            names = {f.get("name") for f in schema}
        part = spec.get("partition")
        if part:
            field = (part.get("definition") or {}).get("field")
            if field is not None and field not in names:
                problems.append(f"partition field {field} is not in the schema")
        for col in spec.get("clustering") or []:
            if col not in names:
                problems.append(f"clustering column {col} is not in the schema")
    if problems:
        return kind, False, "; ".join(problems)
    return kind, True, None


def _check_batches(batches):
    for pdf in batches:
        checked = [check_spec(t) for t in pdf["spec_json"]]
        yield pd.DataFrame({
            "spec_name": pdf["spec_name"],
            "kind": [c[0] for c in checked],
            "valid": [c[1] for c in checked],
            "reason": [c[2] for c in checked],
        })


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: spec_name, kind, valid and the reason it is invalid."""
    from claimlens.session import ship_package

    ship_package(specs.sparkSession)
    return specs.select("spec_name", "spec_json").mapInPandas(
        _check_batches, "spec_name string, kind string, valid boolean, reason string")
