"""Remove passages that an earlier document already has.

Every line or paragraph is cut into units of about seven words, where the words themselves decide: a cut follows the
word pair whose hash is the least among its neighbours.  Equal passages are so cut at equal places, whatever stands
around them.  Each unit is reduced to its words (A-Z lower-cased, punctuation and white space dropped) and those to a
128-bit digest.  Digests are grouped over the whole corpus, and the occurrence that ranks first stays.  The others go
where neighbours that are repeats too add up to ``min_words`` words: shorter runs are too short to tell copies from
chance, and always stay.  Of a passage inside other text some words stay at either end, up to its first and last cut.

NULL and empty texts have no units and come back as they are.  Rows that share an id are the same document: their equal
units at equal places are one occurrence.  Rows without an id are searched for repeats of others, but keep their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.arrays import NOT_WORD, bounded, mixed, powers_to, split_words
from claimlens.session import new_work_dir

UNITS = ("line", "paragraph")
#: word pairs on either side that a cut's hash is compared with
NEIGHBOURS = 5


def cuts(words: np.ndarray) -> np.ndarray:
    """Whether the text is cut after each word, given the words' hashes."""
    most = np.full(NEIGHBOURS, np.iinfo(np.uint64).max)
    pairs = mixed(words + np.uint64(7) * np.append(words[1:], np.uint64(0)))
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([most, pairs, most]), 2 * NEIGHBOURS + 1)
    return pairs == around.min(1)


def unit_digests(texts: pa.Array, unit: str) -> dict[str, np.ndarray]:
    """The units of all texts that have words: row, number in the text, start and stop in characters (up to the next
    unit of the line, or with the line break), words, and two 64-bit halves of the digest."""
    words = split_words(texts, NOT_WORD)
    data = words.data
    breaks = data == 0x0A
    if unit == "paragraph":
        breaks[1:] &= breaks[:-1].copy()
    begins = np.union1d(words.offsets[:-1][words.offsets[1:] > words.offsets[:-1]], np.flatnonzero(breaks) + 1)
    begins = begins[begins < len(data)]
    if len(words.hash):
        after = np.flatnonzero(cuts(words.hash)[:-1]) + 1
        # a word that begins a line begins a unit anyway, with what stands before it
        same_line = np.searchsorted(begins, words.start[after], "right") == np.searchsorted(begins, words.start[after - 1], "right")
        begins = np.union1d(begins, words.start[after[same_line]])
    first = np.searchsorted(words.start, begins)
    count = np.diff(np.append(first, len(words.start)))
    keep = count > 0
    stop = np.append(begins[1:], len(data))
    up, down = powers_to(len(words.hash) + 1)
    halves = []
    for salt in (0, 1):
        sums = np.zeros(len(words.hash) + 1, np.uint64)
        np.cumsum(mixed(words.hash + np.uint64(salt)) * up[:len(words.hash)], out=sums[1:])
        halves.append(mixed((sums[(first + count)[keep]] - sums[first[keep]]) * down[first[keep]]).view(np.int64))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    row = np.searchsorted(words.offsets, begins[keep], "right") - 1
    base = characters[words.offsets[row]]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    return {"row": row, "number": number, "start": characters[begins[keep]] - base, "stop": characters[stop[keep]] - base,
            "words": count[keep], "high": halves[0], "low": halves[1]}


def long_runs(units: list[dict], min_words: int) -> list[dict]:
    """The spans of repeated units whose run of neighbours has enough words; spans that touch are one."""
    runs: list[list[dict]] = []
    for unit in sorted(units, key=lambda u: u["number"]):
        if not runs or unit["number"] != runs[-1][-1]["number"] + 1:
            runs.append([])
        runs[-1].append(unit)
    spans: list[dict] = []
    for unit in (u for run in runs if sum(u["words"] for u in run) >= min_words for u in run):
        if spans and spans[-1]["stop"] == unit["start"]:
            spans[-1]["stop"] = unit["stop"]
        else:
            spans.append({name: unit[name] for name in ("start", "stop", "kept_in")})
    return spans


def without(text: str, spans: list[dict]) -> str:
    ends = [0, *(span["stop"] for span in spans)]
    return "".join(text[a:b] for a, b in zip(ends, [*(span["start"] for span in spans), len(text)]))


def remove_repeats(docs: DataFrame, unit: str = "line", min_words: int = 4, rank: Column | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed``: where each was in the original text
    (characters, end exclusive) and the doc_id that keeps its beginning.

    ``rank`` orders the occurrences, by default the doc_id; ties go to the smaller doc_id and then to the place in the
    text.  A column named ``removed`` is replaced.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    docs = docs.drop("removed")
    ranked = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", (F.col("doc_id") if rank is None else rank).alias("rank"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = unit_digests(batch.column("text"), unit)
            row = pa.array(found.pop("row"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("rank").take(row), *map(pa.array, found.values())],
                names=["doc_id", "rank", *found])

    kind = {name: ranked.schema[name].dataType.simpleString() for name in ("doc_id", "rank")}
    units = ranked.mapInArrow(digests, f"doc_id {kind['doc_id']}, rank {kind['rank']}, number bigint, start bigint, stop bigint, "
                              "words bigint, high bigint, low bigint")
    # most units occur once: half of the digest is enough to drop them
    units.groupBy("low").count().where("count > 1").select("low").write.parquet(f"{work}/often")
    # stored first, so that the join can split a digest that very many units share
    units.join(spark.read.parquet(f"{work}/often"), "low", "left_semi").write.parquet(f"{work}/units")
    units = spark.read.parquet(f"{work}/units")
    place = F.struct("rank", "doc_id", "start")
    (units.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last"))
     .where("first != last").select("high", "low", "first").write.parquet(f"{work}/repeated"))
    removed = (units.join(spark.read.parquet(f"{work}/repeated"), ["high", "low"]).where(place != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set(F.struct(
                   "number", "start", "stop", "words", F.col("first.doc_id").alias("kept_in"))).alias("removed")))
    span = T.StructType().add("start", "long").add("stop", "long").add("kept_in", docs.schema["doc_id"].dataType)
    result = T.StructType([*docs.schema.fields, T.StructField("removed", T.ArrayType(span))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [long_runs(units or [], min_words) for units in batch.column("removed").to_pylist()]
            texts = batch.column("text")
            if any(spans):
                texts = pa.array([without(text, found) if found else text for text, found in zip(texts.to_pylist(), spans)], texts.type)
            kind = batch.schema.field("removed").type.value_type
            kinds = pa.list_(pa.struct([kind.field(name) for name in ("start", "stop", "kept_in")]))
            yield pa.RecordBatch.from_arrays(
                [texts if name == "text" else batch.column(name) for name in batch.schema.names[:-1]] + [pa.array(spans, kinds)],
                names=batch.schema.names)

    return docs.join(removed, "doc_id", "left").select(*docs.columns, "removed").mapInArrow(cut, result)
