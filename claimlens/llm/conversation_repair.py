"""Repair the order of turns in conversations, by the cheapest edits that give a well-formed one.

A grammar over the roles' first letters says what is well-formed: nothing at all, or exchanges of a user's and an
assistant's turn, with a system turn before them at most.  An LR automaton is made from it.  A conversation's turns are
read in order with all edits tried: keep a turn, delete it, give it another role, or insert an empty one.  The stacks
that this leads to form a graph: after each turn there is one node for every different stack, with a link to the
node it was best reached from, and of all ways to equal stacks only the one with the least (cost, audit) goes on.

What a run of turns does to a stack depends on the run alone.  So a long conversation is cut into pieces that
different tasks read; only their costs and edits are then put together, in order.

Turns are taken by ``turn``, NULL first, then by role and a digest of role and text.  A turn is *blank* without any
visible character, a *duplicate* if an earlier one has its role and text, and *truncated* if its last visible character
doesn't end a sentence; only the first of these counts.  Blank turns and duplicates are always deleted.  NULL roles and
texts count as empty: a turn without a role can't stay as it is.  Repeated rows are duplicates, and rows whose
conversation is NULL are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimlens.session import new_work_dir

#: what each part of a conversation can consist of; small letters are roles
GRAMMAR = {
    "WHOLE": (("CONVERSATION", "$"),),
    "CONVERSATION": ((), ("EXCHANGE",)),
    "EXCHANGE": (("BEFORE", "u", "a"),),
    "BEFORE": ((), ("s",), ("EXCHANGE",)),
}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: edits are written K, D, u and a (another role), U and A (inserted); an audit names only the kind of edit
AUDIT = str.maketrans("uaUA", "RRII")

Stack = tuple[frozenset, ...]


def completed(items: set) -> frozenset:
    """A state of the automaton: places in productions, with all that can begin at them."""
    todo, items = list(items), set(items)
    while todo:
        _, right, dot = todo.pop()
        for production in GRAMMAR.get(right[dot], ()) if dot < len(right) else ():
            item = (right[dot], production, 0)
            if item not in items:
                items.add(item)
                todo.append(item)
    return frozenset(items)


@cache
def shifted(state: frozenset, symbol: str) -> frozenset:
    return completed({(left, right, dot + 1) for left, right, dot in state if right[dot:dot + 1] == (symbol,)})


@cache
def stacks_after(stack: Stack, symbol: str) -> tuple[Stack, ...]:
    """All stacks that reading ``symbol`` can give, after any reductions."""
    todo, seen, found = [stack], {stack}, set()
    while todo:
        top = todo.pop()
        if shifted(top[-1], symbol):
            found.add((*top, shifted(top[-1], symbol)))
        for left, right, dot in top[-1]:
            if dot == len(right) and shifted(top[len(top) - dot - 1], left):
                reduced = (*top[:len(top) - dot], shifted(top[len(top) - dot - 1], left))
                if reduced not in seen:
                    seen.add(reduced)
                    todo.append(reduced)
    return tuple(found)


def all_stacks() -> list[Stack]:
    """Every stack there can be between two turns, the empty conversation's first."""
    found = [(completed({("WHOLE", GRAMMAR["WHOLE"][0], 0)}),)]
    for stack in found:
        for letter in "sua":
            found += [s for s in stacks_after(stack, letter) if s not in found]
    return found


STACKS = all_stacks()


class Edge(NamedTuple):
    """A way from one stack to another."""

    start: int
    stop: int
    cost: int
    edits: str


@cache
def insertions(start: int) -> tuple[Edge, ...]:
    """The fewest inserted turns that lead from a stack to each other one."""
    found = {start: Edge(start, start, 0, "")}
    for edge in (todo := [found[start]]):
        for letter in ROLES:
            for stack in stacks_after(STACKS[edge.stop], letter):
                stop = STACKS.index(stack)
                if stop not in found:
                    found[stop] = Edge(start, stop, edge.cost + INSERT, edge.edits + letter.upper())
                    todo.append(found[stop])
    return tuple(found.values())


@cache
def edges_of(letter: str, must_go: bool, truncated: bool) -> tuple[Edge, ...]:
    """All ways in which one turn, with turns inserted before it, changes a stack."""
    found = []
    for first in (edge for start in range(len(STACKS)) for edge in insertions(start)):
        found.append(Edge(first.start, first.stop, first.cost + DELETE, first.edits + "D"))
        for new in () if must_go else (letter, *ROLES):
            more = (REROLE if new != letter else 0) + (KEEP_TRUNCATED if truncated else 0)
            edit = "K" if new == letter else new
            found += [Edge(first.start, STACKS.index(stack), first.cost + more, first.edits + edit)
                      for stack in stacks_after(STACKS[first.stop], new)]
    return tuple(found)


class Node(NamedTuple):
    """A stack reached: its cost above the cheapest, and the place of its edits among all in the audits' order."""

    stack: int
    cost: int
    place: int


def joined(nodes: tuple[Node, ...], edges: Iterable[Edge]) -> tuple[tuple[Node, ...], int, tuple[tuple[int, str], ...]]:
    """The nodes after one more turn or piece, the cost of the cheapest, and for each the node and edits that led to it.

    Audits of equal cost never begin with one another, as each ends with the edit of a turn, so comparing them up to a
    node decides unless those are the same.
    """
    at = {node.stack: number for number, node in enumerate(nodes)}
    best: dict[int, tuple] = {}
    for edge in edges:
        if edge.start in at:
            node = nodes[at[edge.start]]
            way = (node.cost + edge.cost, node.place, edge.edits.translate(AUDIT), edge.edits, at[edge.start])
            if edge.stop not in best or way < best[edge.stop]:
                best[edge.stop] = way
    least = min(way[0] for way in best.values())
    places = {audit: place for place, audit in enumerate(sorted({way[1:3] for way in best.values()}))}
    return (tuple(Node(stop, way[0] - least, places[way[1:3]]) for stop, way in best.items()), least,
            tuple((way[4], way[3]) for way in best.values()))


@cache
def read_turn(nodes: tuple[Node, ...], letter: str, must_go: bool, truncated: bool):
    return joined(nodes, edges_of(letter, must_go, truncated))


def way_back(node: int, links: list[tuple[tuple[int, str], ...]]) -> list[str]:
    """The edits that led to a node, turn by turn."""
    found = []
    for link in reversed(links):
        node, edits = link[node]
        found.append(edits)
    return found[::-1]


def best_end(nodes: tuple[Node, ...]) -> tuple[int, int, str]:
    """The node from which a conversation ends best, with the cost and the turns inserted last."""
    ends = [(node.cost + edge.cost, node.place, edge.edits.translate(AUDIT), edge.edits, number)
            for number, node in enumerate(nodes) for edge in insertions(node.stack) if stacks_after(STACKS[edge.stop], "$")]
    cost, _, _, edits, number = min(ends)
    return number, cost, edits


# ---------------------------------------------------------------- pieces of conversations

PIECES = ("piece bigint, turns bigint, first_turn bigint, last_turn bigint, blank bigint, duplicate bigint, "
          "truncated bigint, illegal bigint, first_role string, last_role string, ids array<string>, "
          "ways array<struct<start: int, stop: int, cost: bigint, edits: array<string>>>")


class Piece:
    """Turns of one conversation read in order.  The stack before them is known only where the conversation begins."""

    def __init__(self, conversation, begins: bool):
        self.conversation, self.ids = conversation, []
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.faults, self.illegal, self.roles = [0, 0, 0], 0, []
        self.paths = [[(Node(start, 0, 0),), 0, []] for start in range(1 if begins else len(STACKS))]
        self.starts = [path[0][0].stack for path in self.paths]

    def read(self, turn: int | None, letter: str, fault: int, key: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if fault:
            self.faults[fault - 1] += 1
        if self.ids and self.roles[1] + letter not in ("su", "ua", "au"):
            self.illegal += 1
        self.roles = [self.roles[0] if self.ids else letter, letter]
        self.ids.append(key)
        for path in self.paths:
            path[0], more, link = read_turn(path[0], letter, fault in (1, 2), fault == 3)
            path[1] += more
            path[2].append(link)

    def row(self, number: int) -> tuple:
        ways = [(start, node.stack, node.cost + cost, way_back(at, links))
                for start, (nodes, cost, links) in zip(self.starts, self.paths) for at, node in enumerate(nodes)]
        return (self.conversation, number, self.turns, self.first_turn, self.last_turn, *self.faults, self.illegal, *self.roles,
                self.ids, [dict(zip(("start", "stop", "cost", "edits"), way)) for way in ways])


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def with_conversation(turns: DataFrame, columns: str) -> tuple[T.StructType, pa.Schema]:
    """``columns`` behind the conversation's id, for Spark and for Arrow."""
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns).fields])
    return schema, to_arrow_schema(schema)


def read_pieces(turns: DataFrame, most_turns: int) -> DataFrame:
    """The pieces of all conversations, from turns that are sorted within their partitions."""
    kind, schema = with_conversation(turns, PIECES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, piece = TaskContext.get().partitionId() << 33, None
        for batch in batches:
            done = []
            for conversation, turn, letter, fault, copies, key in zip(*[
                    batch.column(c).to_pylist() for c in ("conv_id", "turn", "letter", "fault", "copies", "id")]):
                for copy in range(copies):
                    new = piece is None or conversation != piece.conversation
                    if new or len(piece.ids) == most_turns:
                        begins = piece is not None and new
                        if piece:
                            done.append(piece.row(number))
                            number += 1
                        piece = Piece(conversation, begins)
                    piece.read(turn, letter, fault if not copy else (1 if fault == 1 else 2), key)
            yield batch_of(done, schema)
        if piece:
            yield batch_of([piece.row(number)], schema)

    return turns.mapInArrow(read, kind)


RESULT = ("piece bigint, place bigint, edits array<string>, last string, gaps bigint, blank bigint, duplicate bigint, "
          "truncated bigint, illegal bigint, cost bigint, audit string")


def put_together(pieces: DataFrame) -> DataFrame:
    """The chosen edits of every piece, and the conversation's figures beside its first."""
    kind, schema = with_conversation(pieces, RESULT)
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*[c for c in pieces.columns if c not in ("conv_id", "ids")]))).alias("pieces"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conversation, parts in zip(batch.column("conv_id").to_pylist(), batch.column("pieces")):
                parts = parts.as_py()
                nodes, total, links = (Node(0, 0, 0),), 0, []
                for part in parts:
                    # a way's number stands for its edits, in the audits' order
                    audits = ["".join(way["edits"]) for way in part["ways"]]
                    order = {audit: chr(0x100 + at) for at, audit in enumerate(sorted({a.translate(AUDIT) for a in audits}))}
                    edges = [Edge(way["start"], way["stop"], way["cost"], order[a.translate(AUDIT)]) for way, a in zip(part["ways"], audits)]
                    before = nodes
                    nodes, more, found = joined(nodes, edges)
                    total += more
                    chosen = {(way["start"], way["stop"]): at for at, way in enumerate(part["ways"])}
                    links.append(tuple((at, chosen[before[at].stack, node.stack]) for node, (at, _) in zip(nodes, found)))
                end, more, last = best_end(nodes)
                picked = [part["ways"][way]["edits"] for part, way in zip(parts, way_back(end, links))]
                known = [p for p in parts if p["turns"]]
                distinct = sum(p["turns"] for p in known) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:]))
                gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - distinct if known else 0
                between = sum(a["last_role"] + b["first_role"] not in ("su", "ua", "au") for a, b in zip(parts, parts[1:]))
                figures = (gaps, *[sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated")],
                           between + sum(p["illegal"] for p in parts), total + more,
                           ("".join("".join(edits) for edits in picked) + last).translate(AUDIT))
                rows, place = [], 0
                for number, (part, edits) in enumerate(zip(parts, picked)):
                    final = number == len(parts) - 1
                    rows.append((conversation, part["piece"], place, edits, last if final else "", *(figures if not number else [None] * 7)))
                    place += sum(len(e) - e.count("D") for e in edits)
                yield batch_of(rows, schema)

    return whole.mapInArrow(choose, kind)


# ---------------------------------------------------------------- the operator

def visible(text: Column) -> Column:
    """The text without white space at its end."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+$", "")


def marked(column: str) -> Column:
    """The value as text that differs for NULL and every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def with_ids(turns: DataFrame) -> DataFrame:
    """The columns used, and ``id``, which only equal turns share."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    said = F.md5(F.concat("role", F.lit("\n"), "text").cast("binary"))
    return turns.withColumns({"said": said, "conversation": marked("conv_id")}).withColumn(
        "id", F.concat_ws(":", "conversation", marked("turn"), "said"))


def edited_columns(turns: DataFrame) -> T.StructType:
    return T.StructType([turns.schema["conv_id"]]).add("place", "long").add("id", "string").add("role", "string")


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay, get another ``role`` or are inserted (those have no ``id``), from the edits of pieces."""
    for batch in batches:
        for at, (place, last, ids, edits) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("place", "last", "ids", "edits")])):
            done = [(None if letter in "UA" else key, ROLES.get(letter.lower()))
                    for key, some in [*zip(ids, edits), (None, last)] for letter in some if letter != "D"]
            conversation = batch.column("conv_id").take(pa.array([at] * len(done), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [conversation, pa.array(range(place, place + len(done)), pa.int64()), pa.array([x[0] for x in done], pa.string()),
                 pa.array([x[1] for x in done], pa.string())], names=["conv_id", "place", "id", "role"])


def repair_conversations(turns: DataFrame, piece_turns: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """Judge and repair all conversations of ``turns`` (conv_id, turn, role, text).

    The first result has a row for each conversation: ``gaps`` in its turn numbers, how many turns are ``blank``,
    ``duplicate`` and ``truncated``, how many neighbours have ``illegal`` roles, and the ``cost`` and ``audit`` of the
    repair.  The second has the repaired turns: conv_id, ``place`` from 0, role and text.  Conversations of more than
    ``piece_turns`` turns are read in pieces.
    """
    spark, work = turns.sparkSession, new_work_dir(turns.sparkSession, "conversations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    named = with_ids(turns)
    end = visible(F.col("text"))
    fault = F.when(end == "", 1).when(~F.substring(end, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    light = stored(named.groupBy("conv_id", "conversation", "turn", "said", "id", F.substring("role", 1, 1).alias("letter"), "role", fault.alias("fault"))
                   .agg(F.count("*").alias("copies")), "turns")
    earliest = F.min(F.struct("turn", "id"))  # NULL comes first
    first = light.groupBy("conversation", "said").agg(earliest.alias("first"))
    light = (light.join(first, ["conversation", "said"])
             .withColumn("fault", F.when((F.col("fault") != 1) & (F.col("id") != F.col("first.id")), 2).otherwise(F.col("fault"))))
    order = ["conv_id", "turn", "role", "said"]
    pieces = stored(read_pieces(light.repartitionByRange(*order).sortWithinPartitions(*order), piece_turns), "pieces")
    chosen = stored(put_together(pieces), "edits")
    figures = chosen.where(F.col("audit").isNotNull()).drop("piece", "place", "edits", "last")

    scripts = chosen.select("conv_id", "piece", "place", "last", "edits").join(pieces.select("piece", "ids"), "piece")
    kept = scripts.mapInArrow(edited_turns, edited_columns(turns))
    texts = named.groupBy("id").agg(F.any_value("role").alias("own_role"), F.any_value("text").alias("text"))
    repaired = kept.where("id IS NOT NULL").join(texts, "id").select(
        "conv_id", "place", F.coalesce("role", "own_role").alias("role"), "text")
    inserted = kept.where("id IS NULL").select("conv_id", "place", "role", F.lit("").alias("text"))
    return figures, repaired.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """sha256 of every conversation's ``role:text`` lines in order.  Turns stream past, so length doesn't matter."""
    kind, schema = with_conversation(turns, "sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if current is None or current[0] != conversation:
                    if current:
                        done.append((current[0], current[1].hexdigest()))
                    current = (conversation, hashlib.sha256(line.encode()))
                else:
                    current[1].update(b"\n" + line.encode())
            yield batch_of(done, schema)
        if current:
            yield batch_of([(current[0], current[1].hexdigest())], schema)

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, kind)
