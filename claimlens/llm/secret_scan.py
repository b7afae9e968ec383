"""Find secrets in texts, with Spark column expressions only.

Three patterns find assignments of a credential, access keys and hexadecimal
strings.  A fourth kind, ``entropy``, adds strings that look random: a window
slides over each long enough run of key characters, the Shannon entropy of its
characters is kept up to date from the character that leaves and the one that
enters, and the highest value is held against the limit of the run's character
class.  Runs on the allow-list, and those that overlap another finding, are left
out.

Offsets count characters from 0, ends are exclusive.  NULL and empty texts have no
findings.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
RANDOM_RUN = r"[A-Za-z0-9+/_=-]{20,}"
#: character classes of runs, first match counts, with the entropy (bits a character) from which a window looks random;
#: digits alone are never judged, and long words in letters alone come close to random ones, so their limit is high
CLASS_LIMITS = ((r"^[0-9]+$", 99.0), (r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z_=-]+$", 4.0), (r"^[A-Z0-9]+$", 3.6), (r".", 3.8))
#: runs that are no secrets: UUIDs, and keys with a word inside that says they are examples.  The same word before a
#: separator excuses nothing
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)[a-z0-9](example|sample|placeholder)|(example|sample|placeholder)[a-z0-9]|x{6}|0{6}")
#: nor are paths of words.  A path ends in a word, with a short number at most, or in a number, and has no capitals in a
#: row: a word before a separator is also how many keys begin
SEPARATOR, PATH_WORD, PATH_END = "[/_-]", "^[A-Za-z]*[a-z]{3}[A-Za-z]*$", "^([A-Za-z]+[0-9]{0,2}|[0-9]*)$"

SPANS = "array<struct<start: int, stop: int>>"


def _spans(text: Column, pattern: str, holds: Callable[[Column], Column]) -> Column:
    """Where the pattern's matches stand that ``holds`` accepts.  Matches are set off by a
    mark that no pattern can match, and the lengths of the pieces give the places."""
    marked = F.regexp_replace(F.translate(text, "\x01", "\x02"), F.lit(pattern), F.lit("\x01$0\x01"))
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), F.expr(f"CAST(array() AS {SPANS})").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece)
        one = F.array(F.struct(state["at"].alias("start"), end.alias("stop")))
        return F.struct(end.alias("at"), (~state["match"]).alias("match"),
                        F.when(state["match"] & holds(piece), F.concat(state["found"], one))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(F.split(marked, "\x01", -1), begin, step, lambda state: state["found"])


def worked_out(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once even if ``use`` needs it in a loop."""
    return F.get(F.transform(F.array(value), use), 0)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of a text with as many at least.

    Characters come in one by one with the window before them, so the work grows with the length.  The first window is
    filled with a mark that no run has, and windows with it don't count."""
    sums = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    more = F.array(*[F.lit(b - a) for a, b in zip(sums, sums[1:])])

    def change(rest: Column, character: Column) -> Column:
        """What one more ``character`` adds to the sum over the characters' counts."""
        return F.get(more, F.char_length(rest) - F.char_length(F.replace(rest, character, F.lit(""))))

    def slide(state: Column, character: Column) -> Column:
        rest = F.substring(state["window"], 2, window - 1)
        now = state["now"] - change(rest, F.left(state["window"], F.lit(1))) + change(rest, character)
        return F.struct(F.concat(rest, character).alias("window"), now.alias("now"), F.when(
            F.startswith(rest, F.lit("\x01")), state["least"]).otherwise(F.least(state["least"], now)).alias("least"))

    begin = F.struct(F.lit("\x01" * window).alias("window"), F.lit(sums[-1]).alias("now"), F.lit(1e9).alias("least"))
    least = F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), begin, slide, lambda s: s["least"])
    return F.lit(math.log2(window)) - least / window


def is_path(text: Column) -> Column:
    """Whether words and separators make up the run, judged part by part."""
    def judge(parts: Column) -> Column:
        words = F.slice(parts, 1, F.size(parts) - 1)
        return (F.size(words) > 0) & F.forall(words, lambda x: x.rlike(PATH_WORD)) & F.element_at(parts, -1).rlike(PATH_END)
    return ~text.rlike("[A-Z]{2}") & worked_out(F.split(F.regexp_replace(text, "^/", ""), SEPARATOR, -1), judge)


def _looks_random(text: Column) -> Column:
    limit = F.lit(99.0)
    for pattern, bits in reversed(CLASS_LIMITS):
        limit = F.when(text.rlike(pattern), F.lit(bits)).otherwise(limit)
    allowed = is_path(text)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when((limit > 98) | allowed, F.lit(False)).otherwise(highest_entropy(text) >= limit - 1e-9)


def _of_kind(spans: str, kind: int) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["stop"].alias("stop")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, kind, stop) by start and then kind, where
    ``kind`` is a place in KINDS.  A column of that name is replaced."""
    text = F.coalesce("text", F.lit(""))
    checks = ((ASSIGNMENT, lambda m: F.char_length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 12),
              (ACCESS_KEY, lambda m: F.lit(True)), (HEXADECIMAL, lambda m: F.lit(True)), (RANDOM_RUN, _looks_random))
    names = [f"_{kind}" for kind in KINDS]
    found = docs.drop("secrets").withColumns({name: _spans(text, *check) for name, check in zip(names, checks)})
    known = F.concat(*names[:3])
    found = found.withColumn("_entropy", F.when(F.size("_entropy") == 0, F.col("_entropy")).otherwise(F.filter(
        "_entropy", lambda x: ~F.exists(known, lambda y: (y["start"] < x["stop"]) & (x["start"] < y["stop"])))))
    merged = F.array_sort(F.concat(*[_of_kind(name, kind) for kind, name in enumerate(names)]))
    return found.withColumn("secrets", merged).drop(*names)


#: characters of a block: a piece of a long text is cut from the blocks it lies in, not counted from the beginning
BLOCK = 4096


def blocks_of(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.char_length(text) / BLOCK).cast("int")),
                       lambda at: F.substring(text, at * BLOCK + 1, F.lit(BLOCK)))


def cut_from(blocks: Column, start: Column, stop: Column) -> Column:
    """The characters from ``start`` up to ``stop``."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1), "")
    return F.substring(near, start - first * BLOCK + 1, stop - start)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; texts without any stay as they are."""
    found = find_secrets(docs)
    # overlapping findings are cut as one: each piece of text that stays begins where the furthest so far ends
    begin = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("kept"))

    def masked(blocks: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            piece = F.when(x["start"] >= state["at"], F.array(cut_from(blocks, state["at"], x["start"]))).otherwise(
                F.expr("CAST(array() AS array<string>)"))
            return F.struct(F.greatest(state["at"], x["stop"]).alias("at"), F.concat(state["kept"], piece).alias("kept"))
        return F.aggregate("secrets", begin, step, lambda state: F.array_join(F.concat(
            state["kept"], F.array(cut_from(blocks, state["at"], F.char_length("text")))), mask))

    return found.withColumn("text", F.when(F.size("secrets") == 0, F.col("text")).otherwise(
        worked_out(blocks_of(F.col("text")), masked))).select(*docs.columns)
