"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder_of_id(column: str, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def place_by_hash(key: str) -> Column:
    """A fixed place from 0 to 1 for each key; those below a share are a sample of that share."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) / 1_000_000


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of ``key``.

    Counts come from one pass over the two small columns.  A label with fewer rows
    is taken whole, so rare labels are never missed.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    share = F.least(F.lit(1.0), F.lit(float(per_label)) / F.col("count"))
    picked = rows.join(F.broadcast(counts.select(label, share.alias("_share"))), label)
    return picked.where(place_by_hash(key) < F.col("_share")).drop("_share")
