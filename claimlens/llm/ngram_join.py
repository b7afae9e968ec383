"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Each document is the set of its distinct n-grams, as 64-bit hashes.  Sets that
reach the similarity share rare n-grams: with all n-grams ordered from rare to
common, the first ones of both sets (their prefixes) must meet.  How common an
n-gram is comes from a table of counters of fixed size over all documents.  The
prefix adapts to the document: one whose prefix would call up many candidates gets
a longer one, and a partner then has to share that many more of its n-grams
before the two sets are compared in full.

The result is one row per document with its component, so equal sets are
compared once, and groups of near copies don't turn into all their pairs: first
every set of a shared n-gram is compared with the most central one, and then only
pairs whose sets are still in different components.  No other pair is left out.

NULL texts and texts without words have no n-grams and link with nothing.  Rows
with equal ids are kept and judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.arrays import WHITE_SPACE, bounded, lists, mixed, shingles, split_words
from claimlens.operators.graph import connected_components
from claimlens.session import new_work_dir

#: n-gram counters, and bits of the filters that keep rows without a partner at home
COUNTERS, FILTER_BITS = 1 << 20, 1 << 25
#: where in a key the filters' two bit numbers begin
FILTER_SHIFTS = (20, 39)
COUNTER_BLOCKS = 64
LONGEST_NEED = 4


def distinct_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, begin, end)``: the sorted distinct n-grams of all texts, and each text's bounds."""
    row, value = shingles(split_words(texts, WHITE_SPACE), n)
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        value[begin:end].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    edges = np.concatenate([[0], np.cumsum(new)])[edges]
    return value[new], edges[:-1], edges[1:]


def set_keys(values: np.ndarray, begin: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit key of each set; 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(salt)), dtype=np.uint64)])
    return (sums[end] - sums[begin]).view(np.int64)


def parities(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """A bitmap of each set in which every n-gram flips one bit.  It has the first power of
    two bits, 64 or more, that is not below the set's size."""
    size = end - begin
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64))
    first = np.cumsum(bits) - bits
    place = (values >> np.uint64(32)).astype(np.int64) & np.repeat(bits - 1, size)
    flips = np.bincount(np.repeat(first, size) + place, minlength=int(bits.sum())) & 1
    offsets = np.append(first, bits.sum()) // 8
    return pa.Array.from_buffers(pa.binary(), len(size), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.packbits(flips.astype(bool), bitorder="little"))])


def least_difference(a: bytes, b: bytes) -> int:
    """A number of n-grams that two sets differ by at least, from their bitmaps.  The larger
    bitmap is folded to the size of the other first, as if it had been made with fewer bits."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _signatures(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = np.zeros(COUNTERS, np.int64), None
        for batch in bounded(batches):
            values, begin, end = distinct_shingles(batch.column("text"), n)
            counts += np.bincount((values & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
            names = ["doc_id", "n_shingles", "set_key", "set_check", "parity", "block", "counts"]
            doc = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(end - begin), pa.array(set_keys(values, begin, end, 1)),
                 pa.array(set_keys(values, begin, end, 2)), parities(values, begin, end),
                 pa.nulls(len(doc), pa.int32()), pa.nulls(len(doc), pa.binary())], names=names)
        if names:
            none = pa.nulls(COUNTER_BLOCKS, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(COUNTER_BLOCKS, doc.type), none, none, none, pa.nulls(COUNTER_BLOCKS, pa.binary()),
                 pa.array(range(COUNTER_BLOCKS), pa.int32()),
                 pa.array([x.tobytes() for x in counts.reshape(COUNTER_BLOCKS, -1)], pa.binary())], names=names)
    return sign


def _counter_table(signed: DataFrame) -> np.ndarray:
    """The counters of all tasks added up: a fixed number of values at any corpus size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
            names=["block", "counts"])

    parts = signed.where(F.col("block").isNotNull()).select("block", "counts")
    table = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), np.int64)
    for row in parts.repartition(COUNTER_BLOCKS, "block").mapInArrow(add, parts.schema).collect():
        table[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(table.ravel(), 2**32 - 1).astype(np.uint32)


def _key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with two bits for each key, taken from those parts of it that
    the counters don't use.  What it lets through by chance is dropped by the joins that follow."""
    bits = keys.select(F.explode(F.array(*[
        F.shiftrightunsigned(column, shift).bitwiseAND(FILTER_BITS - 1) for shift in FILTER_SHIFTS])).alias("bit"))
    words = (bits.select(F.shiftright("bit", 6).alias("word"),
                         F.expr("shiftleft(1L, CAST(bit & 63 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for shift in FILTER_SHIFTS:
        bit = keys.view(np.uint64) >> np.uint64(shift) & np.uint64(FILTER_BITS - 1)
        found &= (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def prefix(values: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The set's rare n-grams by which partners are found, and how many must be shared.

    The cost of asking for ``need`` shared n-grams is the number of sets that hold one of
    the prefix, plus the sets left to compare, at most that number over ``need``.
    """
    size = len(values)
    least = -(-size * percent // 100)
    most = min(size, size - least + LONGEST_NEED)
    common = counts[(values & np.uint64(COUNTERS - 1)).astype(np.int64)]
    if size > 4 * most:
        near = np.flatnonzero(common <= np.partition(common, most - 1)[most - 1])
        values, common = values[near], common[near]
    order = np.lexsort((values, common))[:most]
    partners = np.cumsum(np.maximum(common[order] - usual, 0))
    needs = np.arange(1, min(LONGEST_NEED, least) + 1)
    at = partners[size - least + needs - 1]
    need = int(needs[np.argmin(at + 8 * at / needs)])
    return values[order[:size - least + need]], need


def _prefixes(n: int, percent: int, counts: np.ndarray, shared: np.ndarray | None):
    """Rows of each set's prefix; with ``shared``, only n-grams that pass that filter."""
    usual = float(np.median(counts))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are one set
        for batch in bounded(batches):
            values, begin, end = distinct_shingles(batch.column("text"), n)
            keys = set_keys(values, begin, end, 1)
            grams, rows, needs, lengths = [np.zeros(0, np.uint64)], [], [], []
            for row, key in enumerate(keys.tolist()):
                if begin[row] == end[row] or key in seen:
                    continue
                seen.add(key)
                found, need = prefix(values[begin[row]:end[row]], counts, usual, percent)
                grams.append(found)
                rows.append(row)
                needs.append(need)
                lengths.append(len(found))
            gram, rows, lengths = np.concatenate(grams), np.array(rows, np.int64), np.array(lengths, np.int64)
            at = np.arange(len(gram)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            keep = np.ones(len(gram), bool) if shared is None else _passes(shared, gram)
            row = np.repeat(rows, lengths)[keep]
            columns = {"gram": gram[keep].view(np.int64), "set_key": keys[row]}
            if shared is not None:
                columns |= {"size": (end - begin)[row].astype(np.int32), "place": at[keep].astype(np.int32),
                            "need": np.repeat(np.array(needs, np.int32), lengths)[keep]}
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
    return emit


def _sets(n: int, wanted: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in bounded(batches):
            values, begin, end = distinct_shingles(batch.column("text"), n)
            keys = set_keys(values, begin, end, 1)
            rows = []
            for row in np.flatnonzero(_passes(wanted, keys) & (end > begin)).tolist():
                if keys[row] not in seen:
                    seen.add(keys[row])
                    rows.append(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rows]), lists([values[begin[r]:end[r]].view(np.int64) for r in rows] or
                                             np.zeros(0, np.int64), (end - begin)[rows], pa.int64())],
                names=["set_key", "grams"])
    return emit


def _shared_at_least(size: Column, other: Column, percent: int) -> Column:
    """How many n-grams sets of these sizes share when they just reach the similarity."""
    return F.ceil((size + other) * percent / (100 + percent) - 1e-9)


def _can_meet(a: str, b: str, percent: int) -> Column:
    """Whether a shared n-gram stands early enough in both prefixes for the pair to reach
    the similarity: among the first ones shared, as many as the pair needs."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    least, need = _shared_at_least(size_a, size_b, percent), F.least(F.col(f"{a}.need"), F.col(f"{b}.need"))
    return (F.col(f"{a}.place") < size_a - least + need) & (F.col(f"{b}.place") < size_b - least + need)


def _near_enough(percent: int):
    """Drop pairs whose bitmaps already show that they differ by too much."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            apart = np.array([least_difference(x["parity"], y["parity"]) for x, y in zip(a, b)], np.int64)
            total = np.array([x["size"] + y["size"] for x, y in zip(a, b)], np.int64)
            yield batch.select(["src", "dst"]).filter(pa.array(apart * (100 + percent) <= total * (100 - percent)))
    return judge


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose whole sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("set_key").alias("src"), F.col("grams").alias("a")), "src")
            .join(sets.select(F.col("set_key").alias("dst"), F.col("grams").alias("b")), "dst")
            .withColumn("shared", F.size(F.array_intersect("a", "b"))))
    return both.where(F.col("shared") * 100 >= (F.size("a") + F.size("b") - F.col("shared")) * percent
                      ).select("src", "dst")


def _with_chance(rows: DataFrame, percent: int) -> DataFrame:
    """Prefix rows through which a set can still find a partner, with the most central set
    (``centre``) of their n-gram.

    The n-gram must be shared, and stand early enough for a partner as small as the
    smallest set that has it.  A set then needs as many such rows as it, or the least
    demanding set on the same n-gram, asks for.
    """
    grams = rows.groupBy("gram").agg(
        F.min(F.struct("place", "set_key", "size", "need")).alias("centre"), F.min("set_key").alias("low"),
        F.max("set_key").alias("high"), F.min("size").alias("smallest"), F.min("need").alias("easiest")).where("low < high")
    early = rows.distinct().join(grams.drop("low", "high"), "gram").where(
        F.col("place") < F.col("size") - _shared_at_least(F.col("size"), F.col("smallest"), percent) + F.col("need"))
    met = early.groupBy("set_key").agg(F.count(F.lit(1)).alias("met"))
    return (early.join(met, "set_key").where(F.col("met") >= F.least("need", "easiest"))
            .drop("met", "smallest", "easiest"))


def _meetings(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) of sets in different parts that may share as many prefix n-grams as
    the less demanding of the two asks for.

    Sets that share ``need`` n-grams also share one that is, in both, not among the
    ``need - 1`` commonest.  So these are left out, and the n-grams that most sets have in
    common bring few sets together.
    """
    own = rows.where("rank >= need").withColumn("asked", F.col("need")).alias("a")
    any_up_to_own = rows.withColumn("asked", F.explode(F.sequence(F.lit(1), F.least("need", "rank")))).alias("b")
    met = own.join(any_up_to_own, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.asked") == F.col("b.asked"))
                   & (F.col("a.part") != F.col("b.part")) & _can_meet("a", "b", percent)
                   & ((F.col("b.need") > F.col("a.need")) | (F.col("a.set_key") < F.col("b.set_key"))))
    return met.select(F.least("a.set_key", "b.set_key").alias("src"),
                      F.greatest("a.set_key", "b.set_key").alias("dst")).distinct()


def similar_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest doc_id that can be
    reached over pairs of documents with a similarity of ``percent`` or more."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = new_work_dir(spark, "ngrams")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of the pairs.  Only the sets of pairs that may be similar by their
        bitmaps are built and moved."""
        pairs = (pairs.join(bitmaps.select(F.col("set_key").alias("src"), F.col("bitmap").alias("a")), "src")
                 .join(bitmaps.select(F.col("set_key").alias("dst"), F.col("bitmap").alias("b")), "dst"))
        pairs = stored(pairs.mapInArrow(_near_enough(percent), "src bigint, dst bigint"), f"{name}_near")
        wanted = pairs.select(F.explode(F.array("src", "dst")).alias("set_key"))
        sets = docs.mapInArrow(_sets(n, _key_filter(wanted, "set_key")), "set_key bigint, grams array<bigint>")
        return stored(_similar(pairs, stored(sets.dropDuplicates(["set_key"]), f"{name}_sets"), percent), name)

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_signatures(n), f"doc_id {kind}, n_shingles bigint, set_key bigint, "
                                    "set_check bigint, parity binary, block int, counts binary"), "signatures")
    counts = _counter_table(signed)
    bitmaps = (signed.where("n_shingles > 0").select("set_key", F.struct(F.col("n_shingles").alias("size"), "parity")
                                                     .alias("bitmap")).dropDuplicates(["set_key"]))

    grams = docs.mapInArrow(_prefixes(n, percent, counts, None), "gram bigint, set_key bigint")
    met = (grams.groupBy("gram").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
           .where("low < high").select("gram"))
    rows = stored(docs.mapInArrow(_prefixes(n, percent, counts, _key_filter(met, "gram")),
                                  "gram bigint, set_key bigint, size int, place int, need int"), "prefixes")
    rows = stored(_with_chance(rows, percent), "early")
    stars = stored(rows.where(F.col("set_key") != F.col("centre.set_key")).alias("r").where(
        _can_meet("r", "centre", percent))
        .select(F.least("set_key", "centre.set_key").alias("src"), F.greatest("set_key", "centre.set_key").alias("dst"))
        .distinct(), "stars")

    links = compared(stars, "links")
    parts = connected_components(links)

    # what the comparisons with the centres left apart
    apart = (rows.drop("centre").join(parts.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("part", F.coalesce("component", "set_key")).drop("component"))
    open_grams = (apart.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                            F.count(F.lit(1)).alias("holders")).where("low < high"))
    commonest_first = Window.partitionBy("set_key").orderBy(F.desc("holders"), "gram")
    left = stored(apart.join(open_grams.drop("low", "high"), "gram")
                  .withColumn("rank", F.row_number().over(commonest_first)).drop("holders"), "apart")
    pairs = stored(_meetings(left, percent).join(stars, ["src", "dst"], "left_anti"), "pairs")
    more = compared(pairs, "more")
    if not more.isEmpty():
        parts = connected_components(links.unionByName(more))

    group = F.struct(F.coalesce("component", "set_key").alias("part"),
                     F.when(F.col("component").isNull(), F.col("set_check")).alias("check"))
    members = (signed.where(F.col("block").isNull())
               .join(parts.withColumnRenamed("node", "set_key"), "set_key", "left")
               .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, group).alias("group")))
    first = members.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("first"))
    return members.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
