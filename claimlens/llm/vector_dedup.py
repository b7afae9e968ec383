"""Near-duplicate vectors by cosine similarity.

Vectors are hashed by the signs of their products with random hyperplanes, in
several tables.  Vectors that fall together in a table are compared exactly, in
blocks of bounded size, so a crowded bucket is spread over many tasks.  What
leaves a block is one row per vector, never its pairs.  A pair that meets in
several tables counts only in the first.

Vectors are compared only within a label.  Those that are NULL, zero or hold NULL
or non-finite components, and those without a label, link with nothing.  Equal
vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.graph import connected_components
from claimlens.session import new_work_dir

#: vectors in a block, and rows handed to one call
BLOCK, CALL_ROWS = 1000, 20_000


def hash_sizes(vectors: int, similarity: float, missed: float) -> tuple[int, int]:
    """Tables, and bits of a bucket's number, for so many vectors.

    Bits grow with the logarithm of their number, so the buckets of unlike vectors don't fill up.  There are as many
    tables as it takes for all but the share ``missed`` of the pairs right at the similarity to meet in one.
    """
    bits = min(max(16, math.ceil(math.log2(max(vectors, 1)))), 60)
    meet = min((1 - math.acos(similarity) / math.pi) ** bits, 1 - missed / 2)
    return math.ceil(math.log(missed) / math.log1p(-meet)), bits


def sign_codes(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Each vector's bucket in every table."""
    planes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _coder(tables: int, bits: int):
    def code(batches):
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                codes = sign_codes(_matrix(part.column("embedding")), tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [part.column("rep").take(pa.array(np.repeat(np.arange(len(codes)), tables))),
                     part.column("label").take(pa.array(np.repeat(np.arange(len(codes)), tables))),
                     pa.array(np.full(codes.size, size, np.int32)),
                     pa.array(np.tile(np.arange(tables, dtype=np.int32), len(codes))), pa.array(codes.ravel())],
                    names=["rep", "label", "size", "table", "code"])
    return code


def _links(similarity: float, tables: int, bits: int):
    """Exact comparison of every block pair in a call: each vector's links and a vector of
    its component within the blocks."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("place", "ascending"), ("one", "ascending"), ("two", "ascending")])
        keys = np.stack([rows[c].to_numpy() for c in ("size", "place", "one", "two")], 1)
        edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]]))
        reps, tally, roots = rows["rep"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        block, weight, table = (rows[c].to_numpy() for c in ("block", "copies", "table"))
        for begin, end in zip(edges[:-1], edges[1:]):
            vectors = _matrix(rows["embedding"].slice(begin, end - begin))
            unit = vectors / np.sqrt((vectors ** 2).sum(1))[:, None]
            near = unit @ unit.T >= similarity
            if keys[begin, 2] != keys[begin, 3]:
                near &= block[begin:end, None] != block[None, begin:end]
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            a, b = np.nonzero(near)
            codes = sign_codes(vectors, tables, bits)[:, :table[begin]]
            new = ~(codes[a] == codes[b]).any(1)
            tally[begin:end] += np.bincount(a[new], weight[begin:end][b[new]], end - begin).astype(np.int64)
            root = np.arange(end - begin)
            while True:
                lower = root.copy()
                np.minimum.at(lower, a, root[b])
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            roots[begin:end] = begin + root
        keep = (tally > 0) | (roots != np.arange(len(rows)))
        return pa.table({"rep": pa.array(reps[keep]), "links": pa.array(tally[keep]), "root": pa.array(reps[roots[keep]])})
    return compare


def vector_links(vectors: DataFrame, similarity: float = 0.98, missed: float = 0.001) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors linked directly) and component_id, the
    smallest vec_id reachable over links.  Of the pairs right at ``similarity`` about the
    share ``missed`` isn't found, of closer ones fewer."""
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vectors")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sound = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    keyed = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound")).withColumns({
        "key": F.when(F.col("sound"), F.xxhash64("label", "embedding")),
        "check": F.when(F.col("sound"), F.xxhash64("embedding", "label", F.lit(1)))})
    groups = stored(keyed.where("sound").groupBy("key", "check").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")), "groups")
    tables, bits = hash_sizes(groups.count(), similarity, missed)

    label = groups.schema["label"].dataType.simpleString()
    rep = groups.schema["rep"].dataType.simpleString()
    bucket = ["label", "size", "table", "code"]
    codes = stored(groups.select("rep", "label", "size", "embedding").mapInArrow(
        _coder(tables, bits), f"rep {rep}, label {label}, size int, table int, code bigint"), "codes")
    crowded = codes.groupBy(bucket).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    spread = (codes.join(crowded, bucket)
              .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .select("rep", "size", "table", "block", F.xxhash64(*bucket).alias("place"),
                      F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    spread = stored(spread, "spread")
    calls = spread.count() // CALL_ROWS + 1
    near = stored(spread.join(groups.select("rep", "copies", "embedding"), "rep")
                  .withColumn("call", F.pmod(F.xxhash64("place", "one", "two"), F.lit(calls)))
                  .groupBy("call").applyInArrow(_links(similarity, tables, bits), f"rep {rep}, links bigint, root {rep}"), "near")

    parts = connected_components(near.select(F.col("rep").alias("src"), F.col("root").alias("dst")))
    found = (groups.select("key", "check", "rep", "copies")
             .join(near.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
             .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
             .select("key", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return keyed.join(found, ["key", "check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
