"""Find personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns find the usual forms.  A semi-Markov conditional random field adds
forms that the patterns miss, such as phone numbers without a country code.  It
scores whole spans of up to seven tokens by their shape, and one pass of dynamic
programming over neighbouring tokens chooses boundaries and kinds together.  It
learns from what the patterns find in a bounded sample of texts, once as written
and twice rewritten into other usual forms.

Offsets count characters from 0, ends are exclusive.  What the patterns find always
stays; the field only adds spans that touch none of it.  NULL and empty texts have
no findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import bounded
from claimlens.llm.sampling import place_by_hash

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: phone numbers in pairs, which the strict patterns miss without a +
PAIRS = re.compile(r"(?<![0-9])(00\x20?33\x20|0)[0-9]([\x20.][0-9]{2}){4}(?![0-9])")

Span = tuple[int, int, int]  # kind, start, stop

#: forms of numbers that are no personal data, shown to the field as such
ORDINARY = ("2024-01-05", "05.01.2024", "2.0.1", "10.4.2", "10:30", "1999-2004", "1,250.00", "3.14159", "250 000",
            "12/31/2026", "2026-12-31 23:59:59", "100-200-300", "555-0", "1.2.3-4", "12 15 18 21 24", "10 20 30 40 50 60")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """What the strict patterns find, by kind and start."""
    found, end = [], 0
    for match in DOMAIN.finditer(text):  # the part before the @ is read backwards, so long words cost no more
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((0, start, end))
    found += [(1, *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


class SpanField:
    """Semi-Markov conditional random field over runs of tokens that hold digits or an @."""

    #: a number in pairs after 00 and the country code has seven tokens
    TOKENS, CHARACTERS = 7, 64
    TRIM = ".,;:!?\"'<>"

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}

    @staticmethod
    def runs(text: str) -> Iterator[list[tuple[int, int]]]:
        """Neighbouring tokens with a digit or an @, as places in the text."""
        run: list[tuple[int, int]] = []
        for match in re.finditer(r"\S+", text):
            if not re.search("[0-9@]", match[0]) or (run and text[run[-1][1]:match.start()] != " "):
                if run:
                    yield run
                run = []
            if re.search("[0-9@]", match[0]):
                run.append(match.span())
        if run:
            yield run

    @classmethod
    def trimmed(cls, text: str, start: int, stop: int) -> tuple[int, int]:
        while start < stop and text[start] in cls.TRIM:
            start += 1
        while stop > start and text[stop - 1] in cls.TRIM:
            stop -= 1
        return start, stop

    @staticmethod
    def features(span: str) -> list[str]:
        digits = _digits(span)
        shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
        groups = "-".join(str(min(len(x), 9)) for x in re.findall("[0-9]+", span)[:8])
        return ["any", f"digits {min(len(digits), 20)}", f"shape {shape[:24]}", f"groups {groups}",
                f"zero {digits[:1] == '0'} {groups}",
                f"letters {bool(re.search(r'[^\W\d_]', span))}", f"at {span.count('@')}", f"dots {min(span.count('.'), 4)}",
                f"luhn {len(digits) >= 13 and passes_luhn(digits)}",
                f"bytes {span.count('.') == 3 and all(x.isdigit() and len(x) < 4 and int(x) < 256 for x in span.split('.'))}"]

    def segments(self, text: str, run: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[str]]]:
        """``(from, to, features)`` of every span of tokens that may be one finding."""
        for end in range(1, len(run) + 1):
            for begin in range(max(0, end - self.TOKENS), end):
                start, stop = self.trimmed(text, run[begin][0], run[end - 1][1])
                if 0 < stop - start <= self.CHARACTERS:
                    yield begin, end, self.features(text[start:stop])

    def scores(self, features: list[str]) -> np.ndarray:
        none = np.zeros(len(KINDS))
        return sum((self.weights.get(f, none) for f in features), none)

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The most likely findings of a run; a token outside all of them scores 0."""
        total, back = [0.0] + [-np.inf] * len(run), [(0, -1)] * (len(run) + 1)
        by_end: dict[int, list] = {}
        for begin, end, features in self.segments(text, run):
            by_end.setdefault(end, []).append((begin, self.scores(features)))
        for end in range(1, len(run) + 1):
            total[end], back[end] = total[end - 1], (end - 1, -1)
            for begin, scores in by_end.get(end, ()):
                kind = int(scores.argmax())
                if total[begin] + scores[kind] > total[end]:
                    total[end], back[end] = total[begin] + scores[kind], (begin, kind)
        found, end = [], len(run)
        while end:
            begin, kind = back[end]
            if kind >= 0:
                found.append((kind, *self.trimmed(text, run[begin][0], run[end - 1][1])))
            end = begin
        return found[::-1]

    def train(self, examples: list[tuple[str, list[Span]]], epochs: int = 15, rate: float = 0.3) -> None:
        """Raise the likelihood of the given findings, run by run."""
        data = []
        for text, spans in examples:
            gold = {(start, stop): kind for kind, start, stop in spans}
            for run in self.runs(text):
                parts = [(b, e, f, gold.get(self.trimmed(text, run[b][0], run[e - 1][1]), -1))
                         for b, e, f in self.segments(text, run)]
                inside = sum(run[0][0] <= start < run[-1][1] for start, _ in gold)
                if len(run) <= 40 and inside == sum(kind >= 0 for *_, kind in parts):
                    data.append((len(run), parts))
        for epoch in range(epochs):
            for size, parts in data:
                scores = [self.scores(f) for _, _, f, _ in parts]
                ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
                ahead[0] = behind[size] = 0
                at = 0
                for end in range(1, size + 1):
                    ahead[end] = ahead[end - 1]
                    while at < len(parts) and parts[at][1] == end:
                        ahead[end] = np.logaddexp(ahead[end], ahead[parts[at][0]] + np.logaddexp.reduce(scores[at]))
                        at += 1
                for begin in range(size - 1, -1, -1):
                    behind[begin] = behind[begin + 1]
                    for (b, e, _, _), s in zip(parts, scores):
                        if b == begin:
                            behind[begin] = np.logaddexp(behind[begin], behind[e] + np.logaddexp.reduce(s))
                for (b, e, features, kind), s in zip(parts, scores):
                    slope = -np.exp(ahead[b] + s + behind[e] - ahead[size])
                    if kind >= 0:
                        slope[kind] += 1
                    if np.abs(slope).max() > 1e-3:
                        for f in features:
                            self.weights[f] = self.weights.get(f, 0) * 0.9999 + rate / (1 + epoch / 4) * slope


def rewritten(text: str, spans: list[Span], in_pairs: bool = False) -> tuple[str, list[Span]]:
    """The text with its phone numbers in national forms, of three, three and four digits or
    of pairs, and where everything is then."""
    out, found, at = "", [], 0
    for kind, start, stop in sorted(spans, key=lambda x: x[1]):
        if start < at:
            continue
        value, digits = text[start:stop], _digits(text[start:stop])
        if kind == 3 and len(digits) >= 10:
            a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
            forms = (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")
            if in_pairs:
                one, pairs = digits[-9], re.findall("..", digits[-8:])
                forms = (" ".join([f"0{one}", *pairs]), ".".join([f"0{one}", *pairs]),
                         " ".join(["0033", one, *pairs]), " ".join(["00", "33", one, *pairs]))
            value = forms[int(digits[-2:] if in_pairs else digits[-1]) % len(forms)]
        out += text[at:start]
        found.append((kind, len(out), len(out) + len(value)))
        out, at = out + value, stop
    return out + text[at:], found


def fit_field(docs: DataFrame, texts: int = 1500, around: int = 60) -> SpanField:
    """Learn from about ``texts`` texts that hold digits or an @, chosen by a hash of the doc_id.
    Of each, the surroundings of at most eight such places are looked at."""
    near = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    parts = F.slice(F.regexp_extract_all("text", F.lit(rf"(?s).{{0,{around}}}[0-9@].{{0,{around}}}"), F.lit(0)), 1, 8)
    rows = near.where(place_by_hash("doc_id") < texts / max(near.count(), 1)).select(parts.alias("parts")).distinct().collect()
    examples = []
    for part in sorted({part for row in rows for part in row["parts"]}):
        # the cut may have split a token at either end
        text = re.sub(r"^\S*\s|\s\S*$", " ", part)
        spans = pattern_spans(text)
        if any(all(stop <= m.start() or m.end() <= start for _, start, stop in spans) for m in PAIRS.finditer(text)):
            continue  # would teach that such a number is no personal data
        examples += [(text, spans), rewritten(text, spans), rewritten(text, spans, in_pairs=True)]
    field = SpanField()
    field.train(examples + [(text, []) for text in ORDINARY] * (1 + len(examples) // 200))
    return field


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with ``findings``: (kind, start, stop, added) by kind and start, ``kind`` a place in
    KINDS, ``added`` true for those of the field.  A column of that name is replaced."""
    docs = docs.drop("findings")
    kind = "array<struct<kind: int, start: int, stop: int, added: boolean>>"
    schema = docs.withColumn("findings", F.expr(f"CAST(array() AS {kind})")).schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = batch.column("text")
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, text in zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist()):
                base = pattern_spans(text)
                taken = np.array(sorted((start, stop) for _, start, stop in base)).reshape(-1, 2)
                more = [x for run in field.runs(text) for x in field.best(text, run) if not _touches(taken, x)]
                found[row] = [{"kind": k, "start": a, "stop": b, "added": new} for k, a, b, new in sorted(
                    [(*x, False) for x in base] + [(*x, True) for x in more])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.struct(
                    [("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("added", pa.bool_())])))],
                names=[*batch.schema.names, "findings"])

    return docs.mapInArrow(find, schema)


def _touches(taken: np.ndarray, span: Span) -> bool:
    return bool(((taken[:, 0] < span[2]) & (taken[:, 1] > span[1])).any())
