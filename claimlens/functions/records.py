"""Nested claim documents: parsing the JSON bodies and normalising them.

Claim documents arrive as JSON text.  Objects keyed only by digits
(``{"1": "K13.1", "2": "I10"}``) are really lists; they become lists of
``{key, value}`` entries ordered by the key's integer value, with ``{}``
giving an empty list.  Amounts may arrive as numbers or numeric strings and
become doubles.  Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a claim document body is read.  Digit-keyed objects are read as maps;
# ``paid`` is read as text so numbers and numeric strings are both kept.
CLAIM_BODY_SCHEMA = T.StructType([
    T.StructField("claim", T.StringType()),
    T.StructField("member", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("dob", T.StringType()),
    ])),
    T.StructField("diagnoses", T.MapType(T.StringType(), T.StringType())),
    T.StructField("lines", T.ArrayType(T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("rev", T.StringType()),
        T.StructField("hcpc", T.StringType()),
        T.StructField("paid", T.StringType()),
        T.StructField("modifiers", T.MapType(T.StringType(), T.StringType())),
    ]))),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("notes", T.StringType()),
    T.StructField("adjudication", T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("codes", T.MapType(T.StringType(), T.StringType())),
    ])),
])

ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_DIGITS = "^[0-9]+$"


def parse_claim_body(body: str | Column) -> Column:
    """Parse a claim document's JSON text into ``CLAIM_BODY_SCHEMA``."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, CLAIM_BODY_SCHEMA)


def digit_map_entries(m: Column) -> Column:
    """A digit-keyed map as a list of {key, value} ordered by the key's integer
    value; ``{}`` gives ``[]`` and NULL stays NULL.  A map with any non-digit
    key is not a list and gives NULL."""
    keyed = F.transform(F.map_entries(m), lambda e: F.struct(
        e["key"].cast("decimal(38,0)").alias("n"), e["key"].alias("key"), e["value"].alias("value")))
    ordered = F.transform(F.array_sort(keyed),
                          lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    all_digits = F.forall(F.map_keys(m), lambda k: k.rlike(_DIGITS))
    return F.when(m.isNull(), F.lit(None).cast(T.ArrayType(ENTRY))).when(all_digits, ordered)


def as_double(text: Column) -> Column:
    """A number or numeric string as a double; anything else NULL."""
    return text.try_cast("double")


def normalize_line(line: Column) -> Column:
    """One claim line with its digit-keyed modifiers as entries and paid as double."""
    return F.struct(line["seq"].alias("seq"), line["rev"].alias("rev"),
                    line["hcpc"].alias("hcpc"), as_double(line["paid"]).alias("paid"),
                    digit_map_entries(line["modifiers"]).alias("modifiers"))


def normalize_lines(lines: Column) -> Column:
    """Normalise every element of a list of claim lines, keeping order; an empty
    list stays empty and a missing one NULL."""
    return F.transform(lines, normalize_line)


def claim_records(docs: DataFrame, body: str = "body", keep: list[str] = ()) -> DataFrame:
    """Nested claim documents normalised to the declared claim-record shape:
    record_id, claim, member (dob as date), diagnoses and lines as lists,
    tags and notes, then the columns of ``docs`` named in ``keep``.  Fields outside
    that shape are dropped."""
    parsed = docs.select("record_id", parse_claim_body(body).alias("d"), *keep)
    member = F.when(F.col("d.member").isNull(), F.lit(None)).otherwise(F.struct(
        F.col("d.member.id").alias("id"), F.col("d.member.plan").alias("plan"),
        F.try_to_date(F.col("d.member.dob")).alias("dob")))
    return parsed.select(
        "record_id", F.col("d.claim").alias("claim"), member.alias("member"),
        digit_map_entries(F.col("d.diagnoses")).alias("diagnoses"),
        normalize_lines(F.col("d.lines")).alias("lines"), F.col("d.tags").alias("tags"),
        F.col("d.notes").alias("notes"), *keep)


def claim_lines_of(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per line of each claim document, shaped like the claims table."""
    parsed = docs.select("record_id", parse_claim_body(body).alias("d"))
    exploded = parsed.select("record_id", F.col("d.claim").alias("ClaimID"),
                             F.explode("d.lines").alias("l"))
    mods = F.col("l.modifiers")
    return exploded.select(
        "record_id", "ClaimID", F.col("l.seq").alias("Line_Seq"),
        F.col("l.rev").alias("Revenue_Code"), F.col("l.hcpc").alias("HCPC_CODE"),
        as_double(F.col("l.paid")).alias("LinePaid"),
        mods.getItem("1").alias("MODIFIER_CD"), mods.getItem("2").alias("MODIFIER_CD2"),
        mods.getItem("3").alias("MODIFIER_CD3"), mods.getItem("4").alias("MODIFIER_CD4"))


def map_entries_of(docs: DataFrame, body: str = "body") -> DataFrame:
    """record_id, the diagnoses and the adjudication codes as entry lists."""
    parsed = docs.select("record_id", parse_claim_body(body).alias("d"))
    return parsed.select("record_id",
                         digit_map_entries(F.col("d.diagnoses")).alias("diagnoses"),
                         digit_map_entries(F.col("d.adjudication.codes")).alias("adjudication_codes"))


def normalized_lines_of(docs: DataFrame, body: str = "body") -> DataFrame:
    """record_id and the normalised list of lines, one row per document."""
    parsed = docs.select("record_id", parse_claim_body(body).alias("d"))
    return parsed.select("record_id", normalize_lines(F.col("d.lines")).alias("lines"))
