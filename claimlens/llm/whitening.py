"""Whiten vectors: turn them so that their leading directions are uncorrelated, and scale these to one deviation.

The directions are the leading singular vectors X v = s u of the centred table X, found by Golub-Kahan-Lanczos
bidiagonalisation.  A step multiplies X by a direction v and its transpose by the result u.  Both happen in one pass
over the rows, which keeps nothing as long as the table: u is always X w for a short vector w, and that is what is
stored.  Every new u and v is made orthogonal to all before.  The singular vectors of the small bidiagonal matrix
then combine the steps' directions.

Vectors are compared as whole numbers, ``floor(1024 * entry) + 100000``, so sums and squared distances are exact.
Vectors that are NULL, hold NULL or non-finite entries or entries beyond 2^30, or have another length than most
(among equally frequent lengths the greatest counts) are left out.  Repeated rows count as often as they occur.
Directions without any deviation are never returned, so equal vectors and empty tables give no directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.session import new_work_dir

SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0 ** 30
#: partial sums that one task adds up
FAN_IN = 256


class Whitening(NamedTuple):
    """What whitening needs to know about a table; ``directions`` has one row for each component."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column without NULL lists, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable rows, with ``x``: the vector in whole numbers.  A column of that name is replaced."""
    sound = F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    rows = vectors.drop("x").where(sound & (F.size(column) > 0))
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(column) == (length["length"] if length else -1))
    return rows.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def table_sum(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double",
              tasks: int | None = None) -> np.ndarray:
    """The sum of ``part(block of x)`` over all rows, which lie in ``tasks`` partitions (counted if not given).
    Tasks add up their own blocks; when there are many, more tasks add up those sums, so that the driver gets few."""
    dtype = {"double": np.float64, "bigint": np.int64}[kind]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix_of(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(dtype)))], names=["x"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((matrix_of(batch.column(0)).sum(0) for batch in batches if batch.num_rows), np.zeros(width, dtype))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(dtype)))], names=["x"])

    tasks = tasks or rows.rdd.getNumPartitions()
    parts = rows.select("x").mapInArrow(sums, f"x array<{kind}>")
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(add, f"x array<{kind}>")
    return matrix_of(parts.toArrow().column(0).combine_chunks()).sum(0)


def away_from(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along the orthonormal ``others``; the second time removes what rounding left."""
    for _ in range(2 if others else 0):
        vector = vector - np.array(others).T @ (np.array(others) @ vector)
    return vector


def fit_whitening(rows: DataFrame, components: int = 8, tolerance: float = 1e-14) -> Whitening:
    """The leading directions of the column ``x``, largest deviation first.

    ``rows`` is read once for every step: store it if it is costly to make.  There are at most as many steps as
    dimensions; fewer if all wanted directions stop changing before.
    """
    first = rows.select(F.size("x")).first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    size = first[0]
    tasks = rows.rdd.getNumPartitions()
    counted = table_sum(rows, lambda x: np.append(x.sum(0), len(x)), size + 1, "bigint", tasks)
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        """Length of u = X w, and u times X."""
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.append(u @ x, u @ u)
        found = table_sum(rows, part, size + 1, tasks=tasks)
        return float(np.sqrt(found[-1])), found[:-1]

    total = float(table_sum(rows, lambda x: ((x - mean) ** 2).sum(keepdims=True).ravel(), 1, tasks=tasks)[0])
    random = np.random.default_rng(7)
    small = np.sqrt(total) * 1e-13
    right, left, back = [], [], []       # v, the w of each u, and u times X
    upper = np.zeros((size, size))
    link = 0.0                           # of the last u to the next v
    following = random.normal(size=size)
    values, turned = np.zeros(0), np.zeros((0, 0))
    for step in range(size if total > 0 else 0):
        v = away_from(following, right)
        v /= np.linalg.norm(v)
        right.append(v)
        w = v
        for _ in range(2 if left else 0):
            w = w - np.array(left).T @ (np.array(back) @ w)
        length, times = product(w)
        if length > small:
            w, times = w / length, times / length
        else:                            # this v adds no new u
            length, w, times = 0.0, np.zeros(size), np.zeros(size)
        left.append(w)
        back.append(times)
        upper[step, step] = length
        if step:
            upper[step - 1, step] = link
        following = away_from(times, right)
        link = float(np.linalg.norm(following))
        ends, values, turned = np.linalg.svd(upper[:step + 1, :step + 1])
        if link <= small:                # nothing new in this direction: go on with another
            link, following = 0.0, random.normal(size=size)
        elif step + 1 > 2 * components and (link * np.abs(ends[-1, :components]) <= tolerance * values[0]).all():
            break
    kept = [k for k in range(min(components, len(values))) if values[k] > small]
    return Whitening(n, sums, turned[kept] @ np.array(right) if kept else np.zeros((0, size)), values[kept] / np.sqrt(n),
                     values[kept] ** 2 / total if kept else np.zeros(0))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, one number for each component, and ``deviation``: the exact squared distance from
    the mean, times the square of the number of rows the fit saw.  Columns of those names are replaced."""
    rows = rows.drop("whitened", "deviation")
    n, sums = fitted.rows, fitted.sums
    turn = (fitted.directions / fitted.deviations[:, None]).T if len(fitted.deviations) else np.zeros((len(sums), 0))
    columns = rows.columns

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column("x")) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            furthest = float(np.abs(x * float(n) - sums).max()) if len(x) else 0.0
            if max(furthest ** 2 * len(sums), 2.0 ** 41 * n) >= 2.0 ** 62:
                x = x.astype(object)  # whole numbers of any size
            apart = x * n - sums
            square = pa.array([int(s) for s in (apart * apart).sum(1)], pa.decimal128(38, 0))
            flat = ((x - sums / max(n, 1)).astype(float) @ turn).ravel()
            at = np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, flat), square],
                                             names=[*columns, "whitened", "deviation"])

    added = T.StructType().add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.DecimalType(38, 0))
    return rows.mapInArrow(turned, T.StructType([*rows.schema.fields, *added.fields]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the column ``whitened`` and the identity."""
    rows = whitened.select(F.col("whitened").alias("x"))
    if not components:
        return 0.0
    mean = table_sum(rows, lambda x: np.append(x.sum(0), len(x)), components + 1)
    mean, n = mean[:-1] / max(mean[-1], 1), max(mean[-1], 1)
    products = table_sum(rows, lambda x: ((x - mean).T @ (x - mean)).ravel(), components ** 2) / n
    return float(np.abs(products - np.eye(components).ravel()).max())


def whiten_table(vectors: DataFrame, components: int = 8, column: str = "embedding") -> tuple[DataFrame, Whitening]:
    """Fit on all usable rows and whiten them.  The rows come back stored in the session's work folder."""
    spark = vectors.sparkSession
    work = new_work_dir(spark, "whitening")
    whole_vectors(vectors, column).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    # a pass costs little for a row and much for a task
    tasks = max(spark.sparkContext.defaultParallelism, rows.count() // 50_000)
    fitted = fit_whitening(rows.select("x").coalesce(tasks), components)
    whiten(rows, fitted).write.parquet(f"{work}/whitened")
    return spark.read.parquet(f"{work}/whitened"), fitted
