"""Small helpers for operators that run Arrow batches through Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(text: str = "text") -> Column:
    """Tells apart rows that share a document id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that the documents don't have yet, for what is joined to them."""
    taken = {c.lower() for c in docs.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents, null text as empty; other columns are left behind."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` at most (one long text may exceed it)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        per_row = max(1, batch.column(column).nbytes // batch.num_rows)
        step = max(1, max_bytes // per_row)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def binary_array(data: bytes, ends: list[int]) -> pa.Array:
    """A binary column whose values lie one after the other in ``data``, ending at ``ends``."""
    offsets = pa.array([0, *ends], pa.int64())
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(data)]).cast(pa.binary())
