"""Pack tokenised documents into fixed-length training sequences without padding.

Documents are tokenised once and cut where they pass the capacity.  Which piece
goes where depends only on how many pieces there are of each length, a table of
at most ``capacity`` rows at any corpus size.  On that table minimum bin slack is
solved window by window: the longest length left opens a window, and a subset-sum
over a bitset of reachable totals picks the lengths that fill it closest to
capacity.  A filling is repeated as often as the counts allow.  Lengths that no
filling completes are laid end to end and cut at the window borders, so at most
the last sequence is not full.  Every piece then finds its place from its rank
among the pieces of its length.

NULL and empty texts are documents of one id, the end mark.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.llm.arrays import bounded, lists
from claimlens.session import new_work_dir

PIECES = ("doc_id {id}, start bigint, length int, doc_tokens bigint, ids_crc32 bigint, "
          "ids binary")
#: rows ranked together in one window group
SHARD_ROWS = 50_000


#: letters that have one lower-case form and are not changed by normalisation
LETTERS = "A-Za-zÀ-ÖØ-öø-įıĲ-ſ"
MARKS = ".,;:!?"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that ignores case and never joins text
    across white space.  Each distinct word is encoded once, without the marks after it,
    and remembered, up to a fixed number of words."""

    REMEMBERED = 800_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        #: how the model's vocabulary spells letters; a word of these alone is looked up directly
        self.spelled = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                        for c in (*range(0x61, 0x7B), *range(0xDF, 0x180)) if chr(c).isalpha() and chr(c).islower()}

    def words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        known, spelled = self.known, self.spelled
        if len(known) > self.REMEMBERED:
            known.clear()
        new = [word for word in words if word not in known]
        tokenize, other = self.tokenizer.model.tokenize, []
        for word in new:
            if word.isascii() and word.isalpha() and word.islower():
                ids = [t.id for t in tokenize(word)]
            elif word and all(ord(c) in spelled for c in word):
                ids = [t.id for t in tokenize(word.translate(spelled))]
            else:
                other.append(word)
                continue
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        return [known[word] for word in words]

    def texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text closed by ``end_id``, and the texts' bounds."""
        parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary
        bare = pc.utf8_rtrim(words, MARKS)
        plain = pc.match_substring_regex(bare, f"^[{LETTERS}]+$")
        marks = pc.if_else(plain, pc.replace_substring_regex(words, f"^[{LETTERS}]+", ""), "")
        pieces = pa.concat_arrays([pc.if_else(plain, pc.utf8_lower(bare), words), marks]).dictionary_encode()
        ids = [*self.words(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), struct.pack("<I", end_id)]
        # each word is its letters and its marks; the end mark is the last piece
        letters, marks = pieces.indices.to_numpy()[:len(words)], pieces.indices.to_numpy()[len(words):]
        word = coded.indices.to_numpy(zero_copy_only=False)
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        place = 2 * np.arange(len(word)) + np.repeat(np.arange(len(texts)), np.diff(bounds))
        order = np.full(2 * len(word) + len(texts), len(ids) - 1, np.int32)
        order[place], order[place + 1] = letters[word], marks[word]
        found = lists(np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids]),
                      pa.uint32()).take(pa.array(order))
        return found.flatten().to_numpy(), found.offsets.to_numpy()[2 * bounds + np.arange(len(bounds))].astype(np.int64)


_tokenizers: dict[int, WordTokenizer] = {}


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                    capacity: int = 4096) -> DataFrame:
    """Each document's ids, then ``end_id``, in pieces of at most ``capacity``: doc_id,
    start, length, doc_tokens, ids (little-endian 32-bit) and their crc32."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    key = zlib.crc32(definition.encode())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.setdefault(key, None) or WordTokenizer(definition)
        _tokenizers[key] = tokenizer
        for batch in bounded(batches, max_bytes=1 << 22):
            ids, bounds = tokenizer.texts(batch.column("text"), end_id)
            total = np.diff(bounds)
            count = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(total[row] - start, capacity)
            begin = bounds[row] + start
            raw = [ids[b:b + n].tobytes() for b, n in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()),
                 pa.array(length, pa.int32()), pa.array(total[row], pa.int64()),
                 pa.array([zlib.crc32(x) for x in raw], pa.int64()), pa.array(raw, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def fill_window(counts: dict[int, int], room: int) -> dict[int, int] | None:
    """Lengths (with how many of each) that add up to exactly ``room``, else None.

    ``counts`` is read from the longest length down; bit ``t`` of ``reach`` says that
    total ``t`` can be made, and the bitsets after each step lead back to the lengths.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    if not room:
        return {}
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << (length * times) & mask
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    else:
        return None
    picked: dict[int, int] = {}
    for length, times, before in reversed(steps):
        if not before >> room & 1:
            picked[length] = picked.get(length, 0) + times
            room -= length * times
    return picked


def placement(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, from_rank, to_rank, each, sequence,
    offset)``.  ``each`` pieces of a stretch share a sequence, from ``offset`` on; with 0,
    the stretch is laid end to end from there."""
    left, rank, rows = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), []
    sequence, rest = 0, []

    def place(length: int, pieces: int, each: int, offset: int) -> None:
        rows.append((length, rank[length], rank[length] + pieces, each, sequence, offset))
        rank[length] += pieces
        left[length] -= pieces
        if not left[length]:
            del left[length]

    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        filling = fill_window(others, capacity - longest)
        if filling is None:
            rest.append((longest, left.pop(longest)))
            continue
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[k] // n for k, n in filling.items())
        offset = 0
        for length, each in filling.items():
            place(length, times * each, each, offset)
            offset += length * each
        sequence += times
    at = 0
    for length, pieces in rest:
        left[length] = pieces
        first = sequence
        sequence += at // capacity
        place(length, pieces, 0, at % capacity)
        sequence = first
        at += length * pieces
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every stored piece its ``sequence_id`` and ``offset``.  ``pieces`` has a unique
    ``piece`` number; pieces cut at a window border come back as two rows, ``cut`` ids
    after the start of the stored one."""
    spark = pieces.sparkSession
    slim = pieces.drop("ids")
    counts = {r["length"]: r["count"] for r in slim.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        placement(counts, capacity) or [(0, 0, 0, 0, 0, 0)],
        "length int, from_rank long, to_rank long, each int, first long, base long")
    shards = max(counts.values(), default=0) // SHARD_ROWS + 1
    slim = slim.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards)))
    before = (slim.groupBy("length", "shard").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
                          - F.col("count")).drop("count"))
    ranked = (slim.withColumn("rank", F.row_number().over(
                  Window.partitionBy("length", "shard").orderBy("piece")) - 1)
              .join(before, ["length", "shard"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    placed = ranked.join(F.broadcast(plan), "length").where(
        (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    step, full = F.col("rank") - F.col("from_rank"), F.lit(capacity)
    line = F.col("base") + step * F.col("length")
    here = F.least(F.col("length"), full - line % full).cast("int")

    def spot(cut, size, sequence, offset):
        return F.struct(cut.cast("int").alias("cut"), size.cast("int").alias("size"),
                        sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"))

    spots = F.when(F.col("each") > 0, F.array(spot(
        F.lit(0), F.col("length"), F.col("first") + F.expr("(rank - from_rank) div each"),
        F.col("base") + step % F.col("each") * F.col("length")))).otherwise(F.filter(F.array(
            spot(F.lit(0), here, F.col("first") + F.floor(line / full), line % full),
            spot(here, F.col("length") - here, F.col("first") + F.floor(line / full) + 1, F.lit(0))),
            lambda x: x["size"] > 0))
    return (placed.withColumn("spot", F.explode(spots))
            .select("piece", "doc_id", (F.col("start") + F.col("spot.cut")).alias("start"),
                    F.col("spot.size").cast("long").alias("length"), "doc_tokens", "ids_crc32",
                    "spot.cut", (F.col("spot.size") == F.col("length")).alias("whole"),
                    "spot.sequence_id", "spot.offset"))


def store_pieces(pieces: DataFrame) -> DataFrame:
    """Write the pieces to the shared work folder, numbered, and read them back."""
    spark = pieces.sparkSession
    path = new_work_dir(spark, "pieces") + "/table"
    (pieces.withColumn("piece", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                   capacity: int = 4096) -> DataFrame:
    """Packed pieces of all documents: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  ``crc32`` of pieces cut at a border is taken anew."""
    stored = store_pieces(document_pieces(docs, tokenizer_file, end_id, capacity))
    packed = pack_pieces(stored, capacity)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    part = F.expr("substring(ids, cut * 4 + 1, CAST(length AS INT) * 4)")
    cut = (packed.where(~F.col("whole")).drop("ids_crc32")
           .join(stored.select("piece", "ids"), "piece")
           .withColumn("ids_crc32", F.crc32(part)))
    return packed.where("whole").select(columns).unionByName(cut.select(columns))


def training_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                       capacity: int = 4096) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids as little-endian 32-bit."""
    stored = store_pieces(document_pieces(docs, tokenizer_file, end_id, capacity))
    part = F.expr("substring(ids, cut * 4 + 1, CAST(length AS INT) * 4)")
    parts = (pack_pieces(stored, capacity).join(stored.select("piece", "ids"), "piece")
             .groupBy("sequence_id").agg(F.sort_array(F.collect_list(
                 F.struct("offset", part.alias("ids")))).alias("parts")))
    return parts.select("sequence_id", F.expr(
        "unhex(array_join(transform(parts, p -> hex(p.ids)), ''))").alias("ids"))
