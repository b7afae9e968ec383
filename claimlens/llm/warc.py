"""Write web pages to WARC archives, the same ones for the same pages, and read them back.

Pages are sorted by their key and cut into shards at keys that only the table decides, never the cluster.  A task
writes a shard's records one after the other, compressed each on its own, and begins a new file when one has the wanted
size.  A page whose content another page has too becomes a *revisit* of the one with the greatest key and is stored
without content; contents shorter than ``least_bytes`` are always stored.

A file is written under a temporary name and renamed when it is whole.  The manifest, one row for each file with its
size and digest, is written last, and readers read only files that it names: a job that stops leaves no archive, and a
task that runs twice writes the same file again.

NULL and empty contents are records without content.  NULL addresses come back NULL, others with the characters that
an address can't have percent-encoded.  Rows that share a key are records of their own, in order of address and
content; if they share a content too, all with the greatest key keep it.  Rows without a key are left out: a record must
have a name.  Columns besides the three used aren't stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import urllib.parse
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.sampling import place_by_hash
from claimlens.session import new_work_dir

#: raw content of a shard, keys drawn to find where each begins, and the most shards there are
SHARD_BYTES, KEYS_PER_SHARD, MOST_SHARDS = 64 << 20, 16, 20_000
RECORD_NAME = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("key string, uri string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, "
           "payload binary")


def storage(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path``, and the path there."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


def name_of(key: str) -> str:
    return f"<{RECORD_NAME}{urllib.parse.quote(key, safe='')}>"


def sha1_of(data: bytes) -> str:
    """A digest in the form that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record.  A revisit has the headers of the page but not its content."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name_of(key), "WARC-Date": date,
        "WARC-Target-URI": name_of(key)[1:-1] if uri is None else urllib.parse.quote(uri, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": sha1_of(payload), "WARC-Block-Digest": sha1_of(block)}
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name_of(refers_to)}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class ShardFiles:
    """The files of one shard, each written under a temporary name first."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.system, self.folder = storage(folder)
        self.shard, self.file_bytes = shard, file_bytes
        self.done: list[tuple] = []
        self.stream: BinaryIO | None = None

    def add(self, key: str, data: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.shard:06}-{len(self.done):06}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}-{uuid.uuid4().hex}"
            self.stream = self.system.open_output_stream(self.temporary, compression=None)
            self.first, self.records, self.size, self.sha1 = key, 0, 0, hashlib.sha1()
        self.stream.write(data)
        self.sha1.update(data)
        self.last, self.records, self.size = key, self.records + 1, self.size + len(data)
        if self.size >= self.file_bytes:
            self.finish()

    def finish(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.system.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.first, self.last, self.records, self.size, self.sha1.hexdigest()))
            self.stream = None


def shard_starts(pages: DataFrame, key: str, rows: int, total_bytes: int) -> list:
    """The first keys of all shards but the first, drawn from the keys by their hashes: the same for the same table."""
    shards = min(MOST_SHARDS, total_bytes // SHARD_BYTES + 1)
    if shards == 1:
        return []
    drawn = pages.where(place_by_hash(key) < shards * KEYS_PER_SHARD / rows).select(key).distinct().orderBy(key)
    keys = [row[0] for row in drawn.collect()]
    return keys[KEYS_PER_SHARD - 1::KEYS_PER_SHARD]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   least_bytes: int = 1000, file_bytes: int = 256 << 20, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` as archives into ``folder``, a new one that all tasks reach.  ``date`` is every record's."""
    spark = pages.sparkSession
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = pages.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(uri).alias("uri"), content.alias("payload"))
    work = new_work_dir(spark, "warc")
    pages.select("key", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("digest")).write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    total = keys.agg(F.count("*"), F.sum("bytes")).first()
    starts = shard_starts(keys, "key", total[0], total[1] or 0)

    alike = keys.where(F.col("bytes") >= least_bytes)
    shared = alike.groupBy("digest").agg(F.max("key").alias("last"), F.min("key").alias("first")).where("first < last")
    # what a page refers to arrives just before the page, in the same order, so contents move only once
    pointers = (alike.join(shared.select("digest", "last"), "digest").where("key < last").groupBy("key", "digest").agg(F.max("last").alias("last"))
                .select("key", F.lit(None).cast("string").alias("uri"), F.unhex("digest").alias("payload"),
                        F.col("last").cast("string").alias("refers_to"), F.lit(0).alias("step")))
    both = pointers.unionByName(pages.withColumns({"refers_to": F.lit(None).cast("string"), "step": F.lit(1)}))

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(starts, k)).astype("int32")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, same, at = None, {}, None
        for batch in batches:
            done = []
            for row in zip(*[batch.column(c) for c in ("shard", "key", "step", "uri", "payload", "refers_to")]):
                shard, page, step, address, data, refers_to = (x.as_py() for x in row)
                if current is None or current.shard != shard:
                    if current:
                        current.finish()
                        done += current.done
                    current = ShardFiles(folder, shard, file_bytes)
                if page != at:
                    at, same = page, {}
                if step == 0:
                    same[data] = refers_to
                else:
                    earlier = same.get(hashlib.sha1(data).digest()) if same else None
                    current.add(str(page), record(str(page), address, data, earlier, date))
            yield manifest_rows(done)
        if current:
            current.finish()
            yield manifest_rows(current.done)

    sorted_rows = (both.withColumn("shard", shard_of("key")).repartitionById(len(starts) + 1, F.col("shard"))
                   .sortWithinPartitions("shard", "key", "step", "uri", "payload"))
    sorted_rows.mapInArrow(files, MANIFEST).write.parquet(f"{folder}/manifest")


MANIFEST = "file string, first_key string, last_key string, records bigint, bytes bigint, sha1 string"


def manifest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[k] for r in rows], pa.int64() if k in (3, 4) else pa.string()) for k in range(6)]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in MANIFEST.split(", ")])


def headers_of(stream: BinaryIO) -> dict[str, str]:
    """The header lines up to an empty one."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records_of(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed archive, in the columns of ``RECORDS``."""
    def key_in(name: str) -> str:
        return urllib.parse.unquote(name.strip("<>").removeprefix(RECORD_NAME))

    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins here: {version[:40]!r}")
        headers = headers_of(stream)
        block = stream.read(int(headers["content-length"]))
        if sha1_of(block) != headers["warc-block-digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)[1])
        revisit = headers["warc-type"] == "revisit"
        uri = headers["warc-target-uri"]
        yield (key_in(headers["warc-record-id"]), None if uri == headers["warc-record-id"][1:-1] else uri,
               headers["warc-type"], key_in(headers["warc-refers-to"]) if revisit else None, size,
               base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex(), None if revisit else payload)


def batches_of(records: Iterable[tuple], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(", ")]
    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += 500 + len(row[-1] or b"")
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, digests checked.  Revisits have no ``payload``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = storage(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    yield from batches_of(records_of(stream))

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)
