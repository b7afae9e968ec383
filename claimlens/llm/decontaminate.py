"""Find and remove benchmark text in training documents.

All benchmark items go into one generalised suffix automaton over words.  A
document's words are streamed through it, which gives at every word the length
of the longest item passage that ends there.  A passage of ``window`` words (or
a whole item that is shorter) marks its words as hit.  Stretches whose words do
not all occur in the benchmark can't hold a match and are skipped in bulk.

Items are read in blocks of at most ``BLOCK_WORDS`` words, one automaton each,
so what is sent to the executors has a fixed size however long the benchmark is.
NULL and empty texts have no words and no hits; items without words match
nothing; items that share an id count once; rows of documents are judged one by
one, so repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import NOT_WORD, bounded, split_words

BLOCK_WORDS = 100_000


class PassageAutomaton:
    """Suffix automaton of word sequences that knows which items hold a passage."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = [(name, self._add(words), words) for name, words in items if words]
        self.shortest = min((min(len(words), window) for _, _, words in ends), default=window)
        self.vocabulary = np.unique(np.array([w for _, _, ws in ends for w in ws], np.uint64))
        self.items: dict[int, set] = {}
        self.whole: dict[int, list] = {}
        for name, _, words in ends:
            state = 0
            for k, word in enumerate(words, 1):
                state = self.next[state][word]
                if k >= window:
                    self.items.setdefault(self._window_state(state), set()).add(name)
            if len(words) < window:
                self.whole.setdefault(state, []).append((len(words), name))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _fork(self, state: int, word: int) -> int:
        """The state of ``state``'s longest text followed by ``word``, split off if it
        so far shares one with longer texts."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[int]) -> int:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._fork(last, word)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._fork(at, word)
            last = new
        return last

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """``(from, to, item ids)`` of every window in ``words``, by its end."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= self.window:
                yield at - self.window, at, self.items[self._window_state(state)]
            if self.whole and matched >= self.shortest:
                above = state
                while above > 0:
                    for size, name in self.whole.get(above, ()):
                        if size <= matched:
                            yield at - size, at, {name}
                    above = self.link[above]


def _runs(flags: np.ndarray, row: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``least`` set flags within one row."""
    if not len(flags):
        return
    breaks = np.flatnonzero(np.diff(np.where(flags, row, -1 - np.arange(len(row))))) + 1
    edges = np.concatenate([[0], breaks, [len(flags)]])
    keep = (np.diff(edges) >= least) & flags[edges[:-1]]
    yield from zip(edges[:-1][keep].tolist(), edges[1:][keep].tolist())


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[PassageAutomaton]:
    rows, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words(pa.array([item[1]], pa.string()), NOT_WORD).hash.tolist()
        if rows and size + len(words) > block_words:
            yield PassageAutomaton(rows, window)
            rows, size = [], 0
        rows.append((item[0], words))
        size += len(words)
    yield PassageAutomaton(rows, window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (byte ranges of the text that repeat benchmark
    passages, with their number of words) and ``hit_items`` (ids of the items they are from).

    Columns of ``docs`` with these names are replaced.
    """
    found = docs.drop("n_words", "hits", "hit_items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.expr("CAST(array() AS array<struct<start: bigint, stop: bigint, words: bigint>>)"),
        "hit_items": F.expr("CAST(array() AS array<string>)")})
    for automaton in _blocks(benchmark, window, block_words):
        found = found.mapInArrow(_marker(automaton), found.schema)
    return found


def _marker(automaton: PassageAutomaton):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            yield _marked(batch, automaton)
    return mark


def _marked(batch: pa.RecordBatch, automaton: PassageAutomaton) -> pa.RecordBatch:
    words = split_words(batch.column("text"), NOT_WORD)
    vocabulary = automaton.vocabulary
    place = np.searchsorted(vocabulary, words.hash)
    known = np.zeros(len(words.hash), bool)
    if len(vocabulary):
        known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == words.hash
    names = [set(x) for x in batch.column("hit_items").to_pylist()]
    spans: dict[int, list[tuple[int, int]]] = {}
    for begin, end in _runs(known, words.row, automaton.shortest):
        row = int(words.row[begin])
        for start, stop, items in automaton.matches(words.hash[begin:end].tolist()):
            names[row] |= items
            spans.setdefault(row, []).append((begin + start, begin + stop))
    hits = batch.column("hits").to_pylist()
    for row, found in spans.items():
        base = int(words.offsets[row])
        first = int(np.searchsorted(words.row, row))
        for old in hits[row]:
            found.append((first + int(np.searchsorted(words.start[first:], base + old["start"])),
                          first + int(np.searchsorted(words.start[first:], base + old["stop"]))))
        joined: list[list[int]] = []
        for start, stop in sorted(found):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], stop)
            else:
                joined.append([start, stop])
        hits[row] = [{"start": int(words.start[a]) - base, "stop": int(words.stop[b - 1]) - base,
                      "words": b - a} for a, b in joined]
    counts = np.bincount(words.row, minlength=batch.num_rows)
    new = {"n_words": pa.array(counts, pa.int64()),
           "hits": pa.array(hits, batch.schema.field("hits").type),
           "hit_items": pa.array([sorted(x, key=lambda y: (y is None, y)) for x in names],
                                 batch.schema.field("hit_items").type)}
    return pa.RecordBatch.from_arrays(
        [new.get(name, column) for name, column in zip(batch.schema.names, batch.columns)],
        schema=batch.schema)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                          max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages that repeat benchmark text.  A document whose words
    are hit by more than ``max_share`` is dropped whole; the others keep all other text."""
    names = docs.columns
    marked = benchmark_hits(docs, benchmark, window)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    kept = marked.where(hit <= F.col("n_words") * max_share)
    raw = F.col("text").cast("binary")
    pieces = F.transform(F.sequence(F.lit(0), F.size("hits")), lambda at: F.decode(F.substring(
        raw,
        F.when(at == 0, F.lit(0)).otherwise(F.get("hits", at - 1)["stop"]).cast("int") + 1,
        (F.coalesce(F.get("hits", at)["start"], F.octet_length("text"))
         - F.when(at == 0, F.lit(0)).otherwise(F.get("hits", at - 1)["stop"])).cast("int")), "UTF-8"))
    return kept.withColumn("text", F.when(F.size("hits") == 0, F.col("text"))
                           .otherwise(F.array_join(pieces, ""))).select(*names)
