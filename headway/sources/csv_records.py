"""Large CSV files whose quoted text may hold line breaks, read by many tasks.

A line break ends a record only outside quotes, and whether a place is inside quotes depends
on all that stands before it. So the quotes in every byte range are counted first. Sums over
the ranges of a file then tell each task where in its range the first record begins.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

PIECE = 4 << 20  # bytes that a task holds at once, unless a record is longer


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random reads in whatever store its address names."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file(re.sub("^file:/+", "/", path))
    system, inner = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return system.open_input_file(inner)


def record_ends(data: bytes, quotes: int = 0) -> np.ndarray:
    """Places behind the line breaks of ``data`` that end a record, if ``quotes`` quotes stand before it."""
    values = np.frombuffer(data, np.uint8)
    breaks, marks = np.flatnonzero(values == ord("\n")), np.flatnonzero(values == ord('"'))
    return breaks[(np.searchsorted(marks, breaks) + quotes) % 2 == 0] + 1


def next_record(file: pa.NativeFile, at: int, quotes: int) -> int:
    """Where the record behind the first line break from ``at`` on begins; the file's size if there is none."""
    while data := file.read_at(PIECE >> 6, at):
        if len(ends := record_ends(data, quotes)):
            return at + int(ends[0])
        at, quotes = at + len(data), quotes + data.count(b'"')
    return at


def count_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for path, start, stop in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "stop"))):
            with open_file(path) as file:
                counts.append(sum(file.read_at(min(PIECE, stop - at), at).count(b'"') for at in range(start, stop, PIECE)))
        yield batch.append_column("quotes", pa.array(counts, pa.int64()))


def csv_records(spark: SparkSession, paths: list[str], names: list[str], range_bytes: int = 64 << 20) -> DataFrame:
    """The records of CSV files as text: path, record (with its line break). Blank lines are left out.

    Text that holds a quote must be quoted, with its quotes doubled. A file whose header does
    not hold ``names`` in this order stops the job, and so does one that ends inside quotes.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop, before, upto in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "stop", "before", "upto"))):
                with open_file(path) as file:
                    at, end, size = next_record(file, start, before), next_record(file, stop, upto), PIECE
                    if start == 0:
                        header = next(csv.reader([file.read_at(at, 0).decode("utf-8-sig").rstrip("\r\n")]), [])
                        if [n.lower() for n in header] != [n.lower() for n in names]:
                            raise ValueError(f"{path} has the columns {header}, not {names}")
                    if stop == file.size() and upto % 2:
                        raise ValueError(f"{path} ends inside quotes")
                    while at < end:
                        data = file.read_at(min(size, end - at), at)
                        ends = record_ends(data)
                        if at + len(data) == end and (not len(ends) or ends[-1] < len(data)):
                            ends = np.append(ends, len(data))  # the file's last line has no line break
                        if not len(ends):
                            size *= 2
                            continue
                        offsets = np.concatenate([[0], ends]).astype(np.int32)
                        records = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data))
                        yield pa.record_batch([pa.array([path] * len(ends), pa.string()), records], ["path", "record"])
                        at += int(ends[-1])

    files = spark.read.format("binaryFile").load(paths).select("path", "length").where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("stop"))
    tasks = max(1, ranges.count())
    counted = ranges.repartition(tasks).mapInArrow(count_quotes, "path string, start long, stop long, quotes long")
    upto = F.sum("quotes").over(W.partitionBy("path").orderBy("start"))
    placed = counted.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("quotes"))
    return placed.repartition(tasks).mapInArrow(read, "path string, record string").where(~F.col("record").isin("\n", "\r\n"))
