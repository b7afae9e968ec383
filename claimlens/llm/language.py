"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each keeps its
greatest response, and a softmax layer turns those into probabilities.  The
network is trained with numpy on a bounded sample of labelled texts.  A document
is cut into windows from start to end and its probabilities are the average of
its windows', weighted by their length.

A NULL text or one without letters is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import bounded, text_bytes
from claimlens.llm.sampling import sample_by_label

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in rows of WINDOW, zero-filled; each row's text and length."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(sizes[text] - at, WINDOW)
    out = np.zeros((len(text), WINDOW + WIDTHS[-1] - 1), np.uint8)
    inside = np.arange(WINDOW) < length[:, None]
    out[:, :WINDOW][inside] = data
    return out, text, length


class ByteNetwork:
    """Byte filters, max pooling over positions, softmax."""

    def __init__(self, labels: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels = labels
        self.filters = random.normal(0, 0.3, (WIDTHS[-1], 256, FILTERS * len(WIDTHS))).astype(np.float32)
        for k, width in enumerate(WIDTHS):
            self.filters[width:, :, k * FILTERS:(k + 1) * FILTERS] = 0
        self.filters[:, 0] = 0
        self.used = np.abs(self.filters).sum(1, keepdims=True) > 0
        self.dense = random.normal(0, 0.1, (self.filters.shape[2], len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        total = self.filters[0][rows[:, :WINDOW]]
        for k in range(1, WIDTHS[-1]):
            wide = next(i for i, width in enumerate(WIDTHS) if width > k) * FILTERS
            total[:, :, wide:] += self.filters[k][:, wide:][rows[:, k:WINDOW + k]]
        return total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.probabilities(self.responses(rows[k:k + 64]).max(1))
                               for k in range(0, len(rows), 64)] or [np.zeros((0, len(self.labels)))])

    def train(self, rows: np.ndarray, truth: np.ndarray, epochs: int = 12, batch: int = 64,
              rate: float = 0.01, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        parts = [self.filters, self.dense, self.bias]
        means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        step, names = 0, np.arange(self.filters.shape[2])
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for k in range(0, len(rows), batch):
                picked = order[k:k + batch]
                x, y = rows[picked], truth[picked]
                found = self.responses(x)
                best = found.argmax(1)
                pooled = np.take_along_axis(found, best[:, None], 1)[:, 0]
                error = self.probabilities(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = error @ self.dense.T * (pooled > 0)
                slope = np.zeros_like(self.filters)
                for j in range(WIDTHS[-1]):
                    np.add.at(slope[j], (x[np.arange(len(y))[:, None], best + j], names), back)
                slope *= self.used
                slope[:, 0] = 0
                step += 1
                for p, g, m, s in zip(parts, (slope, np.maximum(pooled, 0).T @ error, error.sum(0)),
                                      means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)


def fit_languages(labelled: DataFrame, per_language: int = 400, windows_per_text: int = 4) -> ByteNetwork:
    """Train on about ``per_language`` texts of each value of ``lang``, with at most
    ``windows_per_text`` windows from anywhere in a text.  Rows without either are left out."""
    sample = sample_by_label(labelled.where(F.col("text").isNotNull()).select("doc_id", "text", "lang"),
                             "lang", "doc_id", per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows, text, length = windows(*text_bytes(batch.column("text")))
            order = np.random.default_rng(len(rows)).permutation(len(rows))
            order = order[np.argsort(text[order], kind="stable")]
            place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            keep = order[(place < windows_per_text) & (length[order] >= 24)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text[keep])), pa.array([r.tobytes() for r in rows[keep]], pa.binary())],
                names=["lang", "bytes"])

    found = sorted((r["lang"], bytes(r["bytes"])) for r in sample.mapInArrow(cut, "lang string, bytes binary").collect())
    labels = sorted({lang for lang, _ in found})
    network = ByteNetwork(labels)
    if found:
        rows = np.frombuffer(b"".join(x for _, x in found), np.uint8).reshape(len(found), -1)
        network.train(rows, np.array([labels.index(lang) for lang, _ in found]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language; columns
    of those names are replaced."""
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)}).schema
    labels = np.array([*network.labels, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows, text, length = windows(*text_bytes(batch.column("text")))
            total = np.zeros((batch.num_rows, len(labels) - 1))
            np.add.at(total, text, network.predict(rows) * length[:, None])
            score = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            known = letters.to_numpy(zero_copy_only=False) & (len(labels) > 1)
            best = np.where(known, score.argmax(1) if len(labels) > 1 else 0, len(labels) - 1)
            chance = np.where(known, score.max(1) if len(labels) > 1 else 0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels[best].tolist(), pa.string()), pa.array(np.minimum(chance, 1.0), pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)
