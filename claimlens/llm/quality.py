"""Text quality from how well a text compresses with good and with bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text is compressed with both, in blocks so that a long text
keeps depending on the dictionaries, and the difference of the two sizes over
their sum is turned into a score from 0 to 1 by a logistic curve fitted on labelled
texts that no dictionary holds.  Both labels weigh the same there, so a score above
0.5 says that a text is more like the good ones, however rare these are.  NULL and empty texts have a difference of 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import bounded
from claimlens.llm.sampling import sample_by_label

BLOCK = 2048
LEVEL = 3


class CompressionScore:
    """The dictionaries and the curve; small enough to send with a task."""

    def __init__(self, bad: bytes, good: bytes, slope: float = 1.0, shift: float = 0.0):
        self.dictionaries, self.slope, self.shift = (bad, good), slope, shift
        self._compressors: list = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def difference(self, text: str | None) -> float:
        """From -1 to 1: above 0 if the good examples compress the text better."""
        raw = (text or "").encode()
        if not raw:
            return 0.0
        if not self._compressors:
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content)
                known.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(
                    dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False))
        bad, good = (sum(len(c.compress(raw[k:k + BLOCK])) for k in range(0, len(raw), BLOCK))
                     for c in self._compressors)
        return (bad - good) / (bad + good)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * self.difference(text) + self.shift))))


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve with the greatest likelihood, by Newton steps.
    Both labels weigh the same."""
    scale = max(float(np.abs(x).max()), 1e-9)
    features, found = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ found))
        slope = features.T @ (weight * (y - p)) - 1e-4 * found
        found = found + np.linalg.solve(
            (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2), slope)
    return float(found[0] / scale), float(found[1])


def sample_of_text(text: str, chars: int) -> Column:
    """The text, or if it is longer than ``chars``, blocks from all its parts, at places that its hash decides."""
    blocks = max(1, chars // BLOCK)
    size = min(chars, BLOCK)
    part = F.floor(F.length(text) / blocks)

    def block(k: Column) -> Column:
        return F.substr(text, (k * part + F.pmod(F.xxhash64(text, k), part - size + 1) + 1).cast("int"), F.lit(size))

    return F.when(F.length(text) <= chars, F.col(text)).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), block), ""))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 1000,
                dictionary_bytes: int = 65_536, sample_chars: int = 8_192) -> CompressionScore:
    """Learn from the texts of about ``per_label`` ids of each label in ``labels``, each shown by
    at most ``sample_chars`` characters from all its parts.  Three in four build the dictionaries, the rest the curve.

    The ids are chosen first and sent to the texts, so no text is moved but those learned from.
    """
    chosen = sample_by_label(labels.select("doc_id", label), label, "doc_id", per_label).distinct()
    sample = (docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .withColumn("text", sample_of_text("text", sample_chars)))
    rows = [(r["text"], int(r[label])) for r in sample.orderBy(F.xxhash64("doc_id"), "text").collect()]
    held = rows[::4]
    contents = []
    for value in (0, 1):
        texts = [text.encode()[k:k + BLOCK] for i, (text, y) in enumerate(rows) if i % 4 and y == value
                 for k in range(0, len(text.encode()), BLOCK)]
        contents.append(b"".join(texts)[-dictionary_bytes:])
        try:
            contents[-1] = zstandard.train_dictionary(dictionary_bytes, texts).as_bytes()
        except (zstandard.ZstdError, ValueError):
            pass  # too few texts to train on: their own bytes serve as the dictionary
    model = CompressionScore(*(c or b" " * 8 for c in contents))
    y = np.array([y for _, y in held], float)
    if 0 < y.sum() < len(y):
        model.slope, model.shift = _curve(np.array([model.difference(text) for text, _ in held]), y)
    return model


def score_quality(docs: DataFrame, model: CompressionScore) -> DataFrame:
    """``docs`` with ``score``, from 0 for texts like the bad examples to 1 for those like the good; a column of that name
    is replaced."""
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            scores = [model.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
