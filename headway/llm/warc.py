r"""WARC archives: writing pages as records, and reading archives in parallel.

Writing: pages with equal payloads are stored once. The one with the smallest id becomes a
``response`` record, the others are ``revisit`` records that refer to it and carry its HTTP
head only. A record ends with two line breaks, so the archives are text files with that
separator, which Spark commits whole or not at all.

Reading: an archive is cut into byte ranges, but only its first record has a known place.
Looking for ``WARC/1.`` elsewhere also finds archives inside payloads. So each task takes
every header in its range for a candidate, follows the length it states to its successor,
and on until the chain leaves the range. Pointer jumping from the start of the file over
these chains then tells where the true chain enters each range. Candidates off the chain are
never read. Each range is at last read record by record from its entry.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import fresh_dir

END = "\r\n\r\n"
HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
RECORDS = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as 32 upper-case base-32 letters, five hexadecimal digits at a time."""
    digits = F.sha1(data)
    part = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*part), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def may_be_among(rows: DataFrame, key: str, members: DataFrame, filter_bytes: int) -> DataFrame:
    """Add ``maybe``: false only if the hash ``key`` is surely none of those of ``members``.

    One bit per hash, in a table of ``filter_bytes`` at most that every task gets. The more
    members, the more rows are true without need; none is ever false in error.
    """
    bit = lambda: F.pmod(F.col(key), F.lit(8 * filter_bytes)) + 1
    bits = members.select(F.bitmap_bucket_number(bit()).alias("_bucket"), F.bitmap_bit_position(bit()).alias("_at"))
    bits = bits.groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    at = F.bitmap_bit_position(bit())
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_b", F.bitmap_bucket_number(bit())).join(F.broadcast(bits), F.col("_b") == F.col("_bucket"), "left")
    return found.withColumn("maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_b", "_bucket", "_bits")


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, filter_bytes: int = 32 << 20) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into new archives under ``path``.

    Null html is an empty payload, a null url an empty target. Payloads under
    ``min_revisit_bytes`` are always stored. Rows without a page_id are stored in full, and
    so is a repeated row whose id is the smallest of its payload. Only pages that a filter of
    ``filter_bytes`` takes for revisits are shuffled to tell whether they are.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    # Only ids and digests are shuffled to find equal payloads.
    small = pages.where((F.col("bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = small.groupBy("digest").agg(F.min("page_id").alias("response"), F.max("page_id").alias("last"))
    first = first.where("response < last").select(F.col("digest").alias("d"), "response")
    revisits = small.join(first, (F.col("digest") == F.col("d")) & (F.col("page_id") > F.col("response")))
    revisits = revisits.select(F.col("page_id").alias("id"), "d", "response").distinct()
    pages = pages.withColumn("hash", F.xxhash64("page_id", "digest"))
    marked = may_be_among(pages, "hash", revisits.select(F.xxhash64("id", "d").alias("hash")), filter_bytes)
    same_page = (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("d"))
    checked = marked.where("maybe").join(revisits.hint("shuffle_hash"), same_page, "left").drop("id", "d")
    typed = marked.where("not maybe").withColumn("response", F.lit(None).cast("long")).unionByName(checked)
    again = F.col("response").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", ""),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), urn(F.col("response"))
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
    )
    typed.select(F.concat(head, F.lit(END), block)).write.option("lineSep", END).text(path)


@cache
def _filesystem(scheme: str) -> fs.FileSystem:
    return fs.FileSystem.from_uri(scheme)[0]


def open_archive(path: str) -> pa.NativeFile:
    """Open a file for random reads in whatever store its address names."""
    path = re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "file:///", path))
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def fields(header: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in header.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def header_at(file: pa.NativeFile, offset: int, step: int = 4096) -> tuple[int, dict[str, str]] | None:
    """Length and fields of the header at ``offset``, or None if none with a length stands there."""
    data, size = b"", file.size()
    while offset + len(data) < size:
        data += file.read_at(step, offset + len(data))
        if found := HEADER.match(data):
            named = fields(found[1])
            return (found.end(), named) if named.get("content-length", "").isdecimal() else None
        if data[:7] != b"WARC/1." or END.encode() in data:
            return None
        step *= 2
    return None


def candidate_exits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each byte range: every candidate header, and where its chain leaves the range."""
    for batch in batches:
        for path, start, stop in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "stop"))):
            with open_archive(path) as file:
                data = file.read_at(stop - start + 9, start)  # a header may begin at the last byte
                after = {}
                for m in MAGIC.finditer(data):
                    found = HEADER.match(data, m.start())
                    named = fields(found[1]) if found else None
                    head = (found.end() - found.start(), named) if found else header_at(file, start + m.start())
                    if head and head[1].get("content-length", "").isdecimal():
                        after[start + m.start()] = start + m.start() + head[0] + int(head[1]["content-length"]) + len(END)
            for at in sorted(after, reverse=True):  # successors first
                after[at] = after.get(after[at], after[at])
            yield pa.record_batch([pa.array([path] * len(after), pa.string()), pa.array(list(after), pa.int64()), pa.array(list(after.values()), pa.int64())], ["path", "entry", "leaves"])


def range_entries(candidates: DataFrame) -> DataFrame:
    """Entries of the true chain into each range: those reachable from the start of their file.

    Pointer jumping: every round doubles the stretch that each jump covers, so a file of n
    ranges takes log2(n) rounds. Only candidates that some chain enters can be entries.
    """
    spark = candidates.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "warc-chain")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    entered = candidates.select("path", F.col("leaves").alias("entry")).distinct()
    jumps = stored(candidates.join(entered, ["path", "entry"], "left_semi").unionByName(candidates.where("entry = 0")))
    reached = jumps.where("entry = 0").select("path", "entry")
    while not jumps.isEmpty():
        onward = jumps.join(reached, ["path", "entry"]).select("path", F.col("leaves").alias("entry"))
        reached = stored(reached.unionByName(onward).distinct())
        then = jumps.select("path", F.col("entry").alias("leaves"), F.col("leaves").alias("to"))
        jumps = stored(jumps.join(then, ["path", "leaves"]).select("path", "entry", F.col("to").alias("leaves")))
    return reached


def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each range from its entry, record by record."""
    page = lambda urn: int(urn[10:-1]) if re.fullmatch(r"<urn:page:-?\d+>", urn or "") else None
    for batch in batches:
        for path, at, stop in zip(*(batch.column(c).to_pylist() for c in ("path", "entry", "stop"))):
            rows, held = [], 0
            with open_archive(path) as file:
                while at < stop and (head := header_at(file, at)):
                    length, named = head
                    block = file.read_at(int(named["content-length"]), at + length)
                    at += length + len(block) + len(END)
                    http, _, payload = block.partition(END.encode())
                    kind = named.get("warc-type")
                    if kind == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if named.get("warc-payload-digest") not in (None, f"sha1:{digest}"):
                            raise ValueError(f"{path}: the payload before byte {at} does not match its digest")
                    else:  # the full payload is that of the record it refers to
                        size, digest = int(fields(http).get("content-length", 0)), named.get("warc-payload-digest", "")[5:]
                    rows.append((page(named.get("warc-record-id")), kind, size, digest, page(named.get("warc-refers-to")), payload))
                    held += len(payload)
                    if held > 16 << 20:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)
                        rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)


TYPES = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
NAMES = [column.split()[0] for column in RECORDS.split(", ")]


def read_warc(spark: SparkSession, path: str, range_bytes: int = 8 << 20) -> DataFrame:
    """The records of all uncompressed archives under ``path``: columns of RECORDS.

    A revisit has the size and digest of the payload it stands for, and an empty payload. A
    payload that does not match its digest stops the job; so does a chain that breaks off.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.select("path", "length", begin).withColumn("stop", F.least(F.col("start") + range_bytes, "length"))
    tasks = max(spark.sparkContext.defaultParallelism, ranges.count())
    spread = ranges.repartition(tasks, "path", "start")
    found = fresh_dir(spark, "warc-candidates")
    spread.select("path", "start", "stop").mapInArrow(candidate_exits, "path string, entry long, leaves long").write.parquet(found)
    reached = range_entries(spark.read.parquet(found))
    broken = files.join(reached, (files.length == reached.entry) & (files.path == reached.path), "left_anti")
    if not broken.isEmpty():
        raise ValueError(f"archives whose records do not lead to their end: {[r.path for r in broken.take(5)]}")
    entries = reached.withColumn("start", F.col("entry") - F.col("entry") % range_bytes)
    return spread.join(entries, ["path", "start"]).select("path", "entry", "stop").repartition(tasks, "path", "entry").mapInArrow(read_records, RECORDS)
